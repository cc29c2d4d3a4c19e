"""Delimited-text and CSV readers and writers.

All readers take an explicit schema except ``read_csv_inferred``; all are Spark's own CSV/text
sources, so files are split across tasks and read in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

# Whole numbers with an optional sign: what a BIGINT field of a delimited line must look like.
WHOLE_NUMBER_PATTERN = r"^[+-]?[0-9]+$"


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   strict: bool = False) -> DataFrame:
    """Headerless, unquoted text read by position.

    Lenient: a field that does not parse is NULL, missing fields are NULL, extra fields are
    dropped and quote characters are ordinary data. Strict: the read fails on the first line that
    has a bad field or the wrong number of fields, whatever columns are selected from it. Empty fields
    are NULL; spaces are kept.
    """
    rows = (spark.read.schema(schema)
            .option("sep", sep)
            .option("header", False)
            .option("quote", "")
            .option("mode", "FAILFAST" if strict else "PERMISSIVE")
            .csv(path))
    # Spark parses only the columns that are used. This condition always holds and uses all of them.
    return rows.where(F.xxhash64(*rows.columns) >= F.lit(-2**63)) if strict else rows


def read_csv_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """CSV with a header line: names from the header, types inferred from the values.

    Large files are split over many tasks. With ``multi_line`` quoted values may hold line breaks, and Spark
    then reads each file in one task.
    """
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("escape", '"').option("multiLine", multi_line).csv(path))


def read_csv_with_schema(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """CSV with a header line and a fixed schema; quoted fields may hold separators and (with
    ``multi_line``, read one task per file) line breaks."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("multiLine", multi_line).option("mode", "PERMISSIVE").csv(path))


def read_csv_drop_headers(spark: SparkSession, path: str, schema: StructType, multi_line: bool = False) -> DataFrame:
    """Quoted CSV made of several files joined end to end: every line equal to the header is
    dropped, not only the first. Fields are read as text, header copies filtered out, then cast.
    ``multi_line`` is as in ``read_csv_inferred``."""
    names = [f.name for f in schema.fields]
    as_text = StructType([StructField(n, StringType(), True) for n in names])
    raw = (spark.read.schema(as_text).option("header", False).option("escape", '"')
           .option("multiLine", multi_line).csv(path))
    is_header = F.lit(True)
    for n in names:
        is_header = is_header & (F.col(n) == F.lit(n))
    kept = raw.where(~is_header)
    return kept.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def write_delimited(df: DataFrame, path: str, sep: str = ",", overwrite: bool = True) -> None:
    """Headerless delimited text; by default the target folder's earlier contents are replaced."""
    (df.write.mode("overwrite" if overwrite else "errorifexists")
     .option("sep", sep).option("header", False).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line in every data file; fails (changing nothing) if the target exists.

    Quotes inside values are doubled and spaces are kept, so values with separators, quotes, tabs
    or line breaks survive a read with ``read_csv_with_schema``. NULL is written as an empty
    field; an empty string is written quoted but reads back as NULL.
    """
    (df.write.mode("errorifexists").option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_text_lines(df: DataFrame, path: str, overwrite: bool = True) -> None:
    """Write a one-string-column DataFrame as plain text lines."""
    df.write.mode("overwrite" if overwrite else "errorifexists").text(path)


def check_delimited(spark: SparkSession, path: str, schema: StructType, required: tuple[str, ...] = (),
                    sep: str = ",") -> DataFrame:
    """Raw delimited lines with their fields split out and the reason a line is malformed (NULL
    for a good line). -> line, _parts, reason

    A line is good when it has exactly as many fields as the schema, every BIGINT field is empty
    or a whole number, and every ``required`` field is non-empty.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    width = len(schema.fields)
    # As a generated row, the fields are split once. As a plain column, Spark would move each check below the split
    # and split the line again for every one of them.
    fields = lines.select("line", F.explode(F.array(F.split("line", _regex_quote(sep), -1))).alias("_parts"))
    reason = F.when(F.size("_parts") != F.lit(width), F.lit(f"expected {width} fields"))
    for i, field in enumerate(schema.fields):
        value = F.col("_parts")[i]
        if field.name in required:
            reason = reason.when(value == F.lit(""), F.lit(f"{field.name} is missing"))
        if isinstance(field.dataType, LongType):
            not_whole = ~value.rlike(WHOLE_NUMBER_PATTERN) | value.try_cast(LongType()).isNull()
            reason = reason.when((value != F.lit("")) & not_whole,
                                 F.lit(f"{field.name} is not a whole number"))
    return fields.withColumn("reason", reason)


def split_checked(checked: DataFrame, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """(good rows typed by the schema with empty fields NULL, bad lines with ``line`` and ``reason``)."""
    good = checked.where(F.col("reason").isNull()).select(*[
        F.when(F.col("_parts")[i] == F.lit(""), F.lit(None)).otherwise(F.col("_parts")[i])
        .try_cast(field.dataType).alias(field.name)
        for i, field in enumerate(schema.fields)])
    bad = checked.where(F.col("reason").isNotNull()).select("line", "reason")
    return good, bad


def ingest_delimited(spark: SparkSession, path: str, schema: StructType, required: tuple[str, ...] = (),
                     sep: str = ",") -> tuple[DataFrame, DataFrame]:
    """Split raw delimited lines into typed rows and quarantined lines (see ``check_delimited``).

    Returns (good rows typed by the schema with empty fields NULL, bad lines with columns
    ``line`` and ``reason``).
    """
    return split_checked(check_delimited(spark, path, schema, required, sep), schema)


def _regex_quote(sep: str) -> str:
    return "".join("\\" + c if c in r".^$*+?{}[]\|()" else c for c in sep)

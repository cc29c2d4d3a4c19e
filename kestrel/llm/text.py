"""What the corpus operators share: reading their tables, and the word rule."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def row_key() -> Column:
    """A hash of doc_id and text: names a document even where ids are null or repeat."""
    return F.xxhash64("doc_id", text_or_empty())


def word_count(text: Column) -> Column:
    """Words in a text: each becomes one mark, the space between them goes, and the marks are counted."""
    return F.length(F.translate(F.regexp_replace(text, WORD, "x"), " \t\n\x0b\f\r", "")).cast("long")

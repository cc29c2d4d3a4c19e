"""Drop lines that many documents repeat, with levelled sorted runs of line digests.

Documents come in batches, as a growing corpus gets them. ``LineRuns`` keeps one entry for each line of each
batch in runs that are bucketed and sorted by line. A new batch is merge-anti-joined with the runs: lines that no
run has are new, and their latest document in the batch keeps them. The batch then becomes a run itself. When a
level is full, its runs are merged into one run of the next level, so a batch meets few runs however many came
before it. All runs have the same buckets, so these joins shuffle the new batch and never the runs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import read_table
from kestrel.session import scratch_path

BLANKS = " \t\n\x0b\x0c\r"
MIN_LENGTH = 40
MIN_DOCUMENTS = 5
# A whole table is added in this many batches. As many runs of a level as FAN_OUT are merged into one.
BATCHES = 6
FAN_OUT = 3


class LineRuns:
    """An index of the lines of all batches added so far: line, documents (how many hold it) and keeper."""

    def __init__(self, spark: SparkSession, fan_out: int = FAN_OUT):
        self.spark, self.fan_out = spark, fan_out
        self.buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self.levels: list[list[str]] = []

    def runs(self) -> list[DataFrame]:
        return [self.spark.table(name) for level in self.levels for name in level]

    def add(self, lines: DataFrame) -> None:
        """Add a batch of ``lines`` (document, line). A document must not come in two batches."""
        own = lines.groupBy("line").agg(F.count_distinct("document").alias("documents"), F.max("document").alias("latest"))
        new = reduce(lambda left, run: left.join(run.select("line"), "line", "left_anti"), self.runs(), own)
        keepers = new.select("line", F.col("latest").alias("keeper"))
        self._save(own.select("line", "documents").join(keepers, "line", "left"), 0)

    def counts(self) -> DataFrame:
        """Every line once: in how many documents it is, and the document that keeps it."""
        return self._merged(self.runs())

    def forget(self) -> None:
        """Take the runs out of the session's catalog."""
        for level in self.levels:
            for name in level:
                self.spark.sql(f"DROP TABLE {name}")
        self.levels = []

    def _merged(self, runs: list[DataFrame]) -> DataFrame:
        """Merge runs by joins, which read their buckets in place."""
        either = lambda left, right: left.join(right.toDF("line", "more", "other"), "line", "full").select(
            "line", (F.coalesce("documents", F.lit(0)) + F.coalesce("more", F.lit(0))).alias("documents"), F.greatest("keeper", "other").alias("keeper")
        )
        return reduce(either, (run.select("line", "documents", "keeper") for run in runs))

    def _save(self, entries: DataFrame, level: int) -> None:
        name = f"line_run_{uuid4().hex}"
        writer = entries.write.format("parquet").option("path", scratch_path(self.spark, name))
        writer.bucketBy(self.buckets, "line").sortBy("line").saveAsTable(name)
        self.levels += [[]] * (level + 1 - len(self.levels))
        self.levels[level] = [*self.levels[level], name]
        if len(full := self.levels[level]) == self.fan_out:
            self._save(self._merged([self.spark.table(name) for name in full]), level + 1)
            self.levels[level] = []
            for name in full:
                self.spark.sql(f"DROP TABLE {name}")


def line_digest(line: str, min_length: int) -> bytes | None:
    """A digest of a line without blanks at its ends and with A-Z as a-z; none for lines under ``min_length``."""
    line = line.strip(BLANKS)
    return blake2b(line.encode("utf-8", "surrogatepass").lower(), digest_size=16).digest() if len(line) >= min_length else None


def _digests(min_length: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [list({line_digest(x, min_length) for x in text.as_py().split("\n")} - {None}) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["document"], pa.array(found, pa.list_(pa.binary()))], names=["document", "lines"])

    return read


def _without(min_length: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, texts = [], []
            for text, gone in zip(batch["text"], batch["gone"]):
                lines, gone = text.as_py().split("\n"), set(gone.as_py() or ())
                kept = [x for x in lines if line_digest(x, min_length) not in gone] if gone else lines
                sizes.append((len(lines), len(lines) - len(kept)))
                texts.append("\n".join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array([x[i] for x in sizes], pa.int64()) for i in (0, 1)), pa.array(texts, pa.string())],
                names=["doc_id", "n_lines", "n_dropped", "kept_text"],
            )

    return read


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = MIN_DOCUMENTS, min_length: int = MIN_LENGTH, batches: int = BATCHES,
) -> DataFrame:
    """``docs`` (doc_id: whole number, text) without the lines that at least ``min_documents`` documents hold.

    Lines are equal if they differ only in blanks at their ends and in the case of A-Z. A repeated line stays,
    with all its repeats, in the document with the largest doc_id. Lines of under ``min_length`` code points
    always stay. Returns doc_id, n_lines, n_dropped and kept_text, one row per input row.

    A null or empty text is one empty line. Rows with the same doc_id count as one document, and rows without a
    doc_id as one before all others. An empty table gives an empty result, and other columns are ignored.
    """
    spark = docs.sparkSession
    document = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    rows = docs.select("doc_id", document.alias("document"), F.coalesce("text", F.lit("")).alias("text"))
    path = scratch_path(spark, "lines")
    found = rows.select("document", "text").mapInArrow(_digests(min_length), "document long, lines array<binary>")
    found.select("document", F.explode("lines").alias("line")).write.parquet(path)
    lines = spark.read.parquet(path)

    # The batch with the largest ids comes first, so the first document that a line is found in keeps it.
    shares = [i / batches for i in range(1, batches + 1)]
    cuts = sorted({int(x) for x in lines.approxQuantile("document", shares, 0.01)[:-1]}, reverse=True)
    index = LineRuns(spark)
    for low, high in zip([*cuts, None], [None, *cuts]):
        above = F.lit(True) if low is None else F.col("document") > low
        index.add(lines.where(above if high is None else above & (F.col("document") <= high)))
    path = scratch_path(spark, "repeated-lines")
    index.counts().where(F.col("documents") >= min_documents).select("line", "keeper").write.parquet(path)
    index.forget()

    gone = lines.join(spark.read.parquet(path), "line").where("document != keeper").groupBy("document").agg(F.collect_list("line").alias("gone"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.join(gone, "document", "left").select("doc_id", "text", "gone").mapInArrow(
        _without(min_length), f"doc_id {kind}, n_lines long, n_dropped long, kept_text string"
    )


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's lines, and a digest of what stays without the repeated ones."""
    kept = drop_repeated_lines(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))

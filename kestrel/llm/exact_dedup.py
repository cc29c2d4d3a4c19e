"""Exact de-duplication that stays even when one text makes up a large share of the corpus.

Equal texts are combined in three steps, each of which groups by the text itself and not only by its
digest: inside every map task, then per (digest, salt), then over the salts. A text that a third of all
rows repeat therefore reaches the last step as at most ``salts`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.llm.text import read_table, row_key, text_or_empty

SALTS = 16


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): which row its text keeps, and how many share the text.

    Returns doc_id, keep_id (largest doc_id of the equal texts), group_size, kept, text_sha256 and row, a hash
    of doc_id and text by which ``docs`` can be filtered. A null text
    counts as empty. Rows that repeat a doc_id count one by one in group_size; a null doc_id never wins
    over another id. An empty table gives an empty result; other columns of ``docs`` are ignored.
    """
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    salted = (
        rows.select("doc_id", "text", digest, F.pmod(F.xxhash64("doc_id"), F.lit(salts)).alias("salt"))
        .groupBy("digest", "salt", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    )
    groups = (
        salted.groupBy("digest", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
        .select("digest", "keep_id", "group_size")
    )
    return rows.select("doc_id", digest, row_key().alias("row")).join(groups, "digest").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
        "row",
    )


def document_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copies of every document: the row with the largest doc_id stays."""
    return exact_duplicates(read_table(spark, tables_dir, "documents")).drop("row")


EXACT_DUPLICATES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same_text AS keep_id,
       count(*) OVER same_text AS group_size,
       doc_id = max(doc_id) OVER same_text AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same_text AS (PARTITION BY coalesce(text, ''))
"""

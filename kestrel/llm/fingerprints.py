"""Merkle fingerprints of documents: equal roots mean equal texts, and differing branches locate an edit.

A text is cut into sections at blank lines, into paragraphs at line ends, and into leaves of up to eight
words. Each paragraph's node hashes its leaves, each section's its paragraphs, and the root its sections.
No character is left out of the leaves and separators, so texts that differ have different roots.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.text import read_table, text_or_empty

LEAF = r"\s*+(?:\S++[ \t]*+){1,8}|\s++"
# Range buckets per shuffle partition: enough that the partitions come out even.
BUCKETS_PER_PARTITION = 8


def merkle_tree(text: Column) -> Column:
    """The leaf hashes as sections of paragraphs of leaves: array<array<array<bigint>>>, 32 bits a leaf."""
    return F.transform(
        F.split(text, "\n\n", -1),
        lambda section: F.transform(
            F.split(section, "\n", -1),
            lambda paragraph: F.transform(
                F.regexp_extract_all(paragraph, F.lit(LEAF), F.lit(0)), lambda leaf: F.xxhash64(leaf).bitwiseAND(0xFFFFFFFF)
            ),
        ),
    )


def section_nodes(tree: Column) -> Column:
    """The hash of each section over the hashes of its paragraphs."""
    return F.transform(tree, lambda section: F.xxhash64(F.transform(section, lambda paragraph: F.xxhash64(paragraph))))


def fingerprint_of(tree: Column) -> Column:
    """The tree as text: the root, then '/' before each section, ';' between paragraphs, '.' between leaves."""
    leaves = lambda paragraph: F.array_join(F.transform(paragraph, lambda leaf: F.lower(F.hex(leaf))), ".")
    sections = F.transform(tree, lambda section: F.array_join(F.transform(section, leaves), ";"))
    branches = F.array_join(sections, "/")
    return F.concat(F.substring(F.sha2(branches, 256), 1, 32), F.lit("/"), branches)


def likeness(tree: Column, other: Column) -> Column:
    """Twice the leaves in common over all distinct leaves of both: 1 for equal trees, 0 for disjoint ones."""
    a, b = F.array_distinct(F.flatten(F.flatten(tree))), F.array_distinct(F.flatten(F.flatten(other)))
    total = F.size(a) + F.size(b)
    return F.when(total == 0, 1.0).otherwise(2.0 * F.size(F.array_intersect(a, b)) / total)


def differing_sections(tree: Column, other: Column) -> Column:
    """Numbers (from 0) of the sections whose nodes differ, where an edit must lie."""
    pairs = F.arrays_zip(section_nodes(tree).alias("a"), section_nodes(other).alias("b"))
    marked = F.transform(pairs, lambda pair, i: F.when(~pair["a"].eqNullSafe(pair["b"]), i))
    return F.filter(marked, lambda i: i.isNotNull())


def with_next_text(docs: DataFrame) -> DataFrame:
    """Add ``next_text``: the text of the document that follows in descending doc_id; the last one's is the first's.

    Documents meet in range buckets of doc_id. The highest document of each bucket is also sent to the
    bucket above, whose lowest document it follows, so each text is shuffled once and no window spans the
    table. Null ids rank lowest; rows with one id follow each other in the order of their texts.
    """
    spark = docs.sparkSession
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", text_or_empty().alias("text"), F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf"))).alias("place"))
    shares = [i / buckets for i in range(1, buckets)]
    bounds = rows.where("doc_id IS NOT NULL").select(F.percentile_approx("place", shares, 10 * buckets)).first()[0] or [0.0]
    cuts = [float("-inf"), *sorted(set(bounds)), float("inf")]
    placed = Bucketizer(splits=cuts, inputCol="place", outputCol="bucket").transform(rows)
    # One row per bucket, so these windows and the broadcast are bounded by the number of buckets.
    tops = placed.groupBy("bucket").agg(F.max("place").alias("top"))
    by_bucket = Window.orderBy("bucket")
    above = F.coalesce(F.lead("bucket").over(by_bucket), F.first("bucket").over(by_bucket))
    tops = tops.select(F.col("top").alias("place"), above.alias("also"))
    sent = placed.join(F.broadcast(tops), "place", "left").withColumn(
        "sent", F.explode(F.when(F.col("also").isNull(), F.array(F.struct("bucket", F.lit(0).alias("guest")))).otherwise(
            F.array(F.struct("bucket", F.lit(0).alias("guest")), F.struct(F.col("also").alias("bucket"), F.lit(1).alias("guest")))
        ))
    )
    order = Window.partitionBy("sent.bucket").orderBy("sent.guest", F.col("doc_id").desc_nulls_last(), "text")
    return sent.withColumn("next_text", F.lead("text").over(order)).where("sent.guest = 0").select("doc_id", "text", "next_text")


def half_replaced(text: Column, other: Column) -> Column:
    """The text with its last half replaced by as much of the start of the other text."""
    half = F.floor(F.length(text) / 2).cast("int")
    return F.concat(F.substring(text, F.lit(1), F.length(text) - half), F.substring(other, F.lit(1), half))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text), an edited form of it, and compare with its neighbour.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited, near_next and
    edited_sections. A null text counts as empty; two empty texts are alike (1). One row per input row.
    """
    pairs = with_next_text(docs).withColumn("edited", half_replaced(F.col("text"), F.col("next_text")))
    trees = pairs.select(
        "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
        *(merkle_tree(F.col(c)).alias(f"{c}_tree") for c in ("text", "edited", "next_text")),
    )
    return trees.select(
        "doc_id", "n_chars", "edited_sha256",
        fingerprint_of(F.col("text_tree")).alias("fingerprint"),
        fingerprint_of(F.col("edited_tree")).alias("edited_fingerprint"),
        likeness(F.col("text_tree"), F.col("edited_tree")).alias("near_edited"),
        likeness(F.col("text_tree"), F.col("next_text_tree")).alias("near_next"),
        differing_sections(F.col("text_tree"), F.col("edited_tree")).alias("edited_sections"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and how they respond to an edit."""
    return compare_with_edits(read_table(spark, tables_dir, "documents"))

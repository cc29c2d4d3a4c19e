"""Mine hard negatives: rows of another label that score almost as high as a row of the anchor's own label.

Each anchor has a few positives, and each positive asks for the best negatives in a window of scores below its
own. The windows overlap, so they are not searched one by one. The positives' scores are upper limits that cut
the range of scores into disjoint slots. Every block of rows keeps its best rows for each slot, the blocks'
results are combined per slot, and the windows are answered from the slots in descending order: a window starts
at its positive's own slot and goes on into the next ones until it has enough rows.

Anchors are compared with all rows in blocks, so a task holds one block of each and the scores between them.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.llm.text import read_table
from kestrel.session import scratch_path

POSITIVES = NEGATIVES = 5
# A negative scores at least this share of its positive's score.
LOWEST_PERCENT = 80
# Rows and anchors in a block; their scores take 64 MB.
ROW_BLOCK, ANCHOR_BLOCK = 8192, 1024


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of whole numbers; shorter ones are filled with zeros."""
    lists = vectors.combine_chunks()
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _scores(anchors: pa.ChunkedArray, rows: pa.ChunkedArray) -> np.ndarray:
    """Exact inner products. Doubles are exact, and faster, as long as no sum can pass 2^53."""
    width = max(int(np.max(x.combine_chunks().value_lengths().to_numpy(zero_copy_only=False))) for x in (anchors, rows))
    a, b = _matrix(anchors, width), _matrix(rows, width)
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * width
    return (a.astype(float) @ b.T.astype(float)).astype(np.int64) if largest < 2**53 else a @ b.T


def _best(scores: np.ndarray, rows: np.ndarray, most: int) -> np.ndarray:
    """Those of ``rows`` with the highest scores; of equal scores, the first rows."""
    if len(rows) > most:
        limit = np.partition(scores[rows], len(rows) - most)[len(rows) - most]
        rows = rows[scores[rows] >= limit]
    return rows[np.argsort(-scores[rows], kind="stable")][:most]


def _found(anchor: list, slot: list, picked: list, ids: np.ndarray, scores: list) -> pa.Table:
    sizes = [len(x) for x in picked]
    join = lambda parts: np.concatenate([np.zeros(0, np.int64), *parts])
    return pa.table({
        "anchor_id": np.repeat(np.array(anchor, np.int64), sizes), "slot": np.repeat(np.array(slot, np.int32), sizes),
        "other_id": ids[join(picked).astype(np.int64)], "score": join(scores).astype(np.int64),
    })


def _block_positives(most: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out: tuple[list, list, list, list] = ([], [], [], [])
        if not len(rows) or not len(anchors):
            return _found(*out[:3], np.zeros(0, np.int64), out[3])
        rows = rows.sort_by("vec_id")
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for anchor, label, scores in zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), _scores(anchors["vector"], rows["vector"])):
            best = _best(scores, np.flatnonzero((labels == label) & (ids != anchor)), most)
            for part, value in zip(out, (anchor, 0, best, scores[best])):
                part.append(value)
        return _found(*out[:3], ids, out[3])

    return search


def _block_negatives(most: int, lowest_percent: int):
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        out: tuple[list, list, list, list] = ([], [], [], [])
        if not len(rows) or not len(anchors):
            return _found(*out[:3], np.zeros(0, np.int64), out[3])
        rows = rows.sort_by("vec_id")
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for anchor, label, limits, scores in zip(
            anchors["vec_id"].to_pylist(), anchors["label"].to_pylist(), anchors["limits"].to_pylist(), _scores(anchors["vector"], rows["vector"])
        ):
            limits = np.sort(np.array(limits, np.int64))
            within = (labels != label) & (scores <= limits[-1]) & (100 * scores >= lowest_percent * limits[0])
            wanted = np.flatnonzero(within)
            slots = len(limits) - np.searchsorted(limits, scores[wanted], "left")
            for slot in np.unique(slots):
                best = _best(scores, wanted[slots == slot], most)
                for part, value in zip(out, (anchor, slot, best, scores[best])):
                    part.append(value)
        return _found(*out[:3], ids, out[3])

    return search


def _in_blocks(rows: DataFrame, anchors: DataFrame, search, row_blocks: int, anchor_blocks: int, most: int) -> DataFrame:
    """Apply ``search`` to every block of rows with every block of anchors; keep the best of each (anchor, slot)."""
    block = lambda blocks: F.pmod("spread", F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    keys = ["row_block", "anchor_block"]
    left = rows.select("vec_id", "label", "vector", block(row_blocks).alias("row_block"), every(anchor_blocks).alias("anchor_block"))
    right = anchors.select("*", block(anchor_blocks).alias("anchor_block"), every(row_blocks).alias("row_block")).drop("spread")
    found = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, "anchor_id long, slot int, other_id long, score long")
    rank = F.row_number().over(Window.partitionBy("anchor_id", "slot").orderBy(F.desc("score"), "other_id"))
    return found.withColumn("place", rank).where(F.col("place") <= most)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = POSITIVES, negatives: int = NEGATIVES, lowest_percent: int = LOWEST_PERCENT,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels in the positive's window.

    ``vectors`` has vec_id, label and vector (whole numbers). A score is the inner product with the anchor; a
    hundred times a score must fit a long. Higher scores come first, then smaller ids. An anchor's positives are its first
    ``positives`` other rows of the same label. A positive's window reaches from ``lowest_percent`` of its score
    up to its score, both included. Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score; a positive with an empty window has no row.

    Rows with a null id, label or vector take no part. Of rows that repeat an id, the one with the smallest
    label and then the smallest vector counts. Missing components of a shorter vector count as 0. An empty
    table gives an empty result, and other columns are ignored.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    whole = vectors.select(F.col("vec_id").cast("long"), F.struct(F.col("label").cast("long").alias("label"), F.col("vector").cast("array<long>").alias("vector")).alias("row"))
    single = whole.where("vec_id IS NOT NULL AND row.label IS NOT NULL AND row.vector IS NOT NULL").groupBy("vec_id").agg(F.min("row").alias("row"))
    single.select("vec_id", "row.label", "row.vector", F.xxhash64("vec_id").alias("spread")).write.parquet(path)
    rows = spark.read.parquet(path)
    anchors = spark.read.parquet(path).where(is_anchor)
    row_blocks, anchor_blocks = rows.count() // ROW_BLOCK + 1, anchors.count() // ANCHOR_BLOCK + 1

    best = _in_blocks(rows, anchors, _block_positives(positives), row_blocks, anchor_blocks, positives)
    path = scratch_path(spark, "positives")
    best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("place", "other_id", "score"))).alias("positives")).write.parquet(path)
    chosen = spark.read.parquet(path)

    limited = anchors.join(chosen, F.col("vec_id") == F.col("anchor_id")).select("vec_id", "label", "vector", "spread", F.col("positives.score").alias("limits"))
    slots = _in_blocks(rows, limited, _block_negatives(negatives, lowest_percent), row_blocks, anchor_blocks, negatives)
    # At most ``positives`` slots of ``negatives`` rows each: in order of slot and place, their scores descend.
    merged = slots.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("slot", "place", "other_id", "score"))).alias("slots"))
    positive = F.col("positive")
    in_window = lambda row: (row["slot"] >= positive["place"]) & (row["score"] * 100 >= positive["score"] * lowest_percent)
    answers = (
        chosen.join(merged, "anchor_id").withColumn("positive", F.explode("positives"))
        .select("anchor_id", "positive", F.posexplode(F.slice(F.filter("slots", in_window), 1, negatives)).alias("before", "negative"))
    )
    return answers.select(
        "anchor_id", F.col("positive.other_id").alias("positive_id"), (F.col("before") + 1).alias("rank"),
        F.col("negative.other_id").alias("negative_id"), F.col("positive.score").alias("positive_score"), F.col("negative.score").alias("negative_score"),
    )


def whole_components(vector: Column, scale: int = 256) -> Column:
    """``vector`` scaled and rounded down to whole numbers; null if any component is null or not finite."""
    finite = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def embedding_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth row of the embeddings table.

    Every seventh row gets the next of the ten labels first, which gives labels that the vectors don't explain.
    """
    rows = read_table(spark, tables_dir, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(rows.select("vec_id", label.alias("label"), whole_components(F.col("embedding")).alias("vector")), F.col("vec_id") % 100 == 0)

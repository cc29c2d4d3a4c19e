"""Count, for every row, the rows that are lower in one measure and higher in two others, without listing pairs.

Both measures that take many values are cut into blocks, so the rows lie in a grid. Rows in cells that are lower
and higher in both directions are counted from sums over the grid. What is left lies in the row's own block of one
measure or the other; those blocks are small enough for one task, which counts by merging instead of comparing
pairs. A value that fills a large share of a block gets a block of its own. Rows with equal values never dominate
each other, so nothing needs to be counted inside such a block, however large it is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.session import checkpoint_root

BLOCK_ROWS = 1_000_000


def lower_and_higher(low: np.ndarray, high: np.ndarray, of_low: np.ndarray, of_high: np.ndarray) -> np.ndarray:
    """For each pair (``of_low``, ``of_high``), how many points have a smaller ``low`` and a larger ``high``.

    Points and pairs are lined up by the first measure. Neighbouring stretches of the line are merged by the
    second measure, doubling in length; each merge counts the points of the left stretch for the right one.
    """
    asks = np.r_[np.zeros(len(low), bool), np.ones(len(of_low), bool)]
    # Of equal values, the pair comes before the point in both orders, so ties never count.
    line = np.lexsort((~asks, np.r_[low, of_low]))
    rank = np.empty(len(asks), np.int64)
    rank[np.lexsort((~asks, -np.r_[high, of_high]))] = np.arange(len(asks))
    asks, rank, counts = asks[line], rank[line], np.zeros(len(asks), np.int64)
    place = np.argsort(rank)
    width = 1
    while width < len(asks):
        # ``place`` lists the line by rank; a stable sort by stretch keeps that order inside each stretch.
        merged = place[np.argsort(place // (2 * width), kind="stable")]
        stretch = merged // (2 * width)
        points = ~asks[merged] & (merged // width % 2 == 0)
        before = np.cumsum(points) - points
        starts = np.searchsorted(stretch, stretch)
        right = asks[merged] & (merged // width % 2 == 1)
        counts[merged[right]] += (before - before[starts])[right]
        width *= 2
    out = np.empty(len(asks), np.int64)
    out[line] = counts
    return out[len(low):]


def _both_sides(low_cuts: list[float], high_cuts: list[float]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each row twice, with the numbers of its blocks: as it is, and mirrored, so that "below" becomes "above".

    A value that is a cut has an odd block number, and the values between two cuts have an even one.
    """
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            level, low, high = (batch[name].to_numpy() for name in ("level", "low", "high"))
            low_block, high_block = (np.searchsorted(cuts, x) + np.searchsorted(cuts, x, "right")
                                     for cuts, x in ((low_cuts, low), (high_cuts, high)))
            for side in (1, -1):
                blocks = (low_block, high_block) if side == 1 else (2 * len(low_cuts) - low_block, 2 * len(high_cuts) - high_block)
                columns = [np.full(len(level), side), *(side * x for x in (level, low, high)), *blocks]
                yield pa.RecordBatch.from_arrays(
                    [batch["id"], *map(pa.array, columns)], names=["id", "side", "level", "low", "high", "low_block", "high_block"])

    return place


def _inside_blocks(low: str) -> Callable[[pa.Table], pa.Table]:
    """Count inside one block, where ``low`` is the column to compare for the first measure."""
    def count(rows: pa.Table) -> pa.Table:
        level, lows, highs = (rows[name].to_numpy() for name in ("level", low, "high"))
        found = np.zeros(len(level), np.int64)
        for value in np.unique(level):
            own, above = level == value, level > value
            found[own] = lower_and_higher(lows[above], highs[above], lows[own], highs[own])
        return rows.select(["side", "id"]).append_column("n", pa.array(found))

    return count


def _from_grid(rows: DataFrame, levels: list[int], low_blocks: int, high_blocks: int) -> DataFrame:
    """For each side and cell of the grid, the rows of all cells that are lower and higher than it: ``n``."""
    cells = rows.groupBy("side", "level", "low_block", "high_block").agg(F.count(F.lit(1)).alias("rows"))
    values = F.array(*[F.lit(side * level).cast("long") for side in (1, -1) for level in levels])
    number = F.col("number")
    of = lambda size, step: F.expr(f"number div {step} % {size}")
    grid = rows.sparkSession.range(2 * len(levels) * low_blocks * high_blocks).withColumnRenamed("id", "number").select(
        F.element_at(values, (of(2 * len(levels), low_blocks * high_blocks) + 1).cast("int")).alias("level"),
        F.when(number < len(levels) * low_blocks * high_blocks, 1).otherwise(-1).cast("long").alias("side"),
        of(low_blocks, high_blocks).alias("low_block"), of(high_blocks, 1).alias("high_block"))
    summed = grid.join(cells, ["side", "level", "low_block", "high_block"], "left").withColumn("n", F.coalesce("rows", F.lit(0)))
    for column, order in (("low_block", F.asc), ("high_block", F.desc), ("level", F.desc)):
        others = [x for x in ("side", "level", "low_block", "high_block") if x != column]
        earlier = Window.partitionBy(*others).orderBy(order(column)).rowsBetween(Window.unboundedPreceding, -1)
        summed = summed.withColumn("n", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return summed.where("n > 0").drop("rows")


def dominance_counts(rows: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """How many others each of ``rows`` (id, level, low, high) dominates, and how many dominate it.

    A row dominates those with a larger level, a smaller ``low`` and a larger ``high``, all strictly. Levels are
    whole numbers that take few values, such as ages. No value is null. -> id, dominates, dominated_by
    """
    checkpoint_root(rows.sparkSession)
    rows = rows.select("id", F.col("level").cast("long"), F.col("low").cast("double"), F.col("high").cast("double")).checkpoint()
    levels = [r.level for r in rows.select("level").distinct().collect()]
    blocks = rows.count() // block_rows + 1
    shares = [i / blocks for i in range(1, blocks + 1)]
    low_cuts, high_cuts = (sorted(set(x[:-1])) for x in rows.approxQuantile(["low", "high"], shares, 0.1 / blocks))
    kind = rows.schema["id"].dataType.simpleString()
    placed = rows.mapInArrow(
        _both_sides(low_cuts, high_cuts), f"id {kind}, side long, level long, low double, high double, low_block long, high_block long").checkpoint()
    counted = f"side long, id {kind}, n long"
    inside = placed.where("low_block % 2 = 0").groupBy("side", "low_block").applyInArrow(_inside_blocks("low"), counted)
    found = placed.select("side", "id", F.lit(0).cast("long").alias("n")).unionByName(inside)
    if blocks > 1:
        beside = placed.where("high_block % 2 = 0").groupBy("side", "high_block").applyInArrow(_inside_blocks("low_block"), counted)
        grid = _from_grid(placed, levels, 2 * len(low_cuts) + 1, 2 * len(high_cuts) + 1)
        apart = placed.join(grid, ["side", "level", "low_block", "high_block"]).select("side", "id", "n")
        found = found.unionByName(beside).unionByName(apart)
    of = lambda side: F.sum(F.when(F.col("side") == side, F.col("n")).otherwise(0))
    return found.groupBy("id").agg(of(1).alias("dominates"), of(-1).alias("dominated_by"))


def cohort_dominance_counts(cohort: DataFrame, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """For each customer of ``cohort``, how many others they dominate and how many dominate them.

    A customer dominates older ones who spent less on more items.
    ``cohort`` has cust_id, age, total_amount and total_items. -> cust_id, age, dominates, dominated_by
    """
    counts = dominance_counts(cohort.select(
        F.col("cust_id").alias("id"), F.col("age").alias("level"), F.col("total_amount").alias("low"), F.col("total_items").alias("high")), block_rows)
    return cohort.select("cust_id", "age").join(counts.withColumnRenamed("id", "cust_id"), "cust_id")


COHORT_DOMINANCE_COUNTS_SQL = """
WITH cohort AS (
  SELECT p.cust_id, c.age, sum(p.trans_total) AS total_amount, sum(p.item_num) AS total_items
  FROM purchases p JOIN customers c ON p.cust_id = c.id
  WHERE p.trans_total <= 600 AND c.age BETWEEN 18 AND 25
  GROUP BY p.cust_id, c.age),
pairs AS (
  SELECT a.cust_id AS better, b.cust_id AS worse
  FROM cohort a JOIN cohort b ON a.age < b.age AND a.total_amount > b.total_amount AND a.total_items < b.total_items)
SELECT cust_id, age, (SELECT count(*) FROM pairs WHERE better = cust_id) AS dominates,
       (SELECT count(*) FROM pairs WHERE worse = cust_id) AS dominated_by
FROM cohort
"""

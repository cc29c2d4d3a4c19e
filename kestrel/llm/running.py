"""Running sums inside groups that are too large for one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_before(rows: DataFrame, key: str, amount: str, order: list[Column]) -> DataFrame:
    """Add ``before``: the sum of ``amount`` over the earlier rows with the same ``key``.

    ``rows`` has a column ``chunk`` that splits every group; chunks follow each other by number. No task
    sorts a whole group: rows are summed inside (key, chunk), and only one row per chunk takes part in the
    running sum over a group. ``order`` orders the rows of a chunk.
    """
    inside = Window.partitionBy(key, "chunk").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    over = Window.partitionBy(key).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(key, "chunk").agg(F.sum(amount).alias("amount")).select(
        F.col(key).alias("in_key"), F.col("chunk").alias("in_chunk"),
        F.coalesce(F.sum("amount").over(over), F.lit(0)).alias("base"),
    )
    return rows.withColumn("offset", F.coalesce(F.sum(amount).over(inside), F.lit(0))).join(
        starts, F.col(key).eqNullSafe(F.col("in_key")) & (F.col("chunk") == F.col("in_chunk"))
    ).withColumn("before", F.col("base") + F.col("offset")).drop("in_key", "in_chunk", "base", "offset")

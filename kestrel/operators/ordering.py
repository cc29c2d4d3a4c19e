"""Global row positions in a sort order without funnelling the data through one task.

``row_number()`` over a window with no partition key moves every row to a single task. Here the
data is range-partitioned on the sort key (balanced by sampling), sorted inside each partition
and checkpointed once so that partition contents are fixed. Each partition's row count gives an
offset; the offsets table has one row per partition, so broadcasting it is bounded by the
partition count, not by the data.

Range partitioning cannot split rows with equal keys, so a group of identical rows holding a
large share of the table would land in one task. Callers that keep copies therefore collapse
identical rows first to one row with a copy count (``weight_col``), and positions advance by
that count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.functions import floor_div
from kestrel.session import checkpoint_root

_LOCAL_BITS = 33


def with_global_position(df: DataFrame, order_by: list[str], partitions: int | None = None,
                         position_col: str = "position", weight_col: str | None = None) -> DataFrame:
    """Add ``position`` = 1, 2, 3, ... in ``order_by`` order (ascending).

    Rows that tie on every ``order_by`` column get consecutive positions in an arbitrary order,
    so callers pass a key that is unique up to identical rows. With ``weight_col`` a row stands
    for that many identical rows: its position is the first of theirs, and the next row's
    position is larger by the weight.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order_by).sortWithinPartitions(*order_by).checkpoint(eager=True)
    tagged = (ranged.withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_mid", _LOCAL_BITS))
              .withColumn("_local", F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))))
    if weight_col is None:
        sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    else:
        sizes = tagged.groupBy("_part").agg(F.sum(weight_col).alias("_rows"))
        before = Window.partitionBy("_part").orderBy("_local").rowsBetween(Window.unboundedPreceding, -1)
        tagged = tagged.withColumn("_local", F.coalesce(F.sum(weight_col).over(before), F.lit(0)))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part", "inner")
            .withColumn(position_col, (F.col("_offset") + F.col("_local") + F.lit(1)).cast("long"))
            .drop("_mid", "_part", "_local", "_offset"))


def with_copy_ranges(df: DataFrame, order_by: list[str]) -> DataFrame:
    """Identical rows collapsed to one, with the run of positions their copies take in sort order.

    Copies are counted inside each map task before the shuffle, so a row repeated across a third
    of the table moves as one row per task. -> df's columns, first_position, copies
    """
    collapsed = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies"))
    return with_global_position(collapsed, order_by, position_col="first_position", weight_col="copies")


def every_nth_row(df: DataFrame, order_by: list[str], step: int = 200) -> DataFrame:
    """Systematic sample: rows at positions step, 2*step, ... counted from 1 in sort order.

    Identical rows each take their own position. Each distinct row emits only the multiples of
    ``step`` inside its run of positions, so the work after the sort is the size of the sample.
    -> position, df's columns
    """
    runs = with_copy_ranges(df, order_by)
    last = F.col("first_position") + F.col("copies") - 1
    first_hit = floor_div(F.col("first_position") + (step - 1), step) * step
    last_hit = floor_div(last, step) * step
    hits = runs.where(first_hit <= last_hit).withColumn(
        "position", F.explode(F.sequence(first_hit, last_hit, F.lit(step).cast("long"))))
    return hits.select("position", *df.columns)

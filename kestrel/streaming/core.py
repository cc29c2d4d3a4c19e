"""Stream sources, sinks and the run helper shared by the streaming reports.

Aggregating reports run in update mode. Each micro-batch's changed rows are written by
``foreachBatch`` to ``<result>/batch=<id>``; a retried batch overwrites its own folder, so a
restart after a failure never counts a batch twice. The current result is the latest row per
key across batches (``read_latest``). Every few batches that result is saved as a snapshot, so a read
opens one snapshot and a few batches, however long the stream has run. Append-only reports use Spark's file sink, whose commit log
gives exactly-once files.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def file_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 1,
                fmt: str = "parquet") -> DataFrame:
    """A stream over the files arriving in ``path``, oldest first, ``files_per_batch`` per batch."""
    return (spark.readStream.schema(schema).format(fmt)
            .option("maxFilesPerTrigger", files_per_batch).load(path))


SNAPSHOT_EVERY = 10
SNAPSHOTS = "_snapshots"


def _batches(spark: SparkSession, folder: str, before: int | None = None) -> list[int]:
    """Numbers of the completely written ``batch=<id>`` folders in ``folder``, in order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(os.path.join(folder, "batch=*", "_SUCCESS"))
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    ids = sorted(int(status.getPath().getParent().getName().removeprefix("batch=")) for status in found)
    return [i for i in ids if before is None or i < before]


def changelog_writer(result_path: str, keys: list[str] | None = None, snapshot_every: int = SNAPSHOT_EVERY):
    """``foreachBatch`` function writing each batch's updated rows to its own folder.

    With the ``keys`` of the result, every ``snapshot_every`` batches it also saves the whole result so far.
    A retried batch overwrites both, and reads neither.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(os.path.join(result_path, f"batch={batch_id}"))
        if keys and (batch_id + 1) % snapshot_every == 0:
            latest = _latest(spark, result_path, keys, batch_id)
            latest.write.mode("overwrite").parquet(os.path.join(result_path, SNAPSHOTS, f"batch={batch_id}"))
    return write


def run_update(query: DataFrame, result_path: str, checkpoint: str, keys: list[str] | None = None,
               snapshot_every: int = SNAPSHOT_EVERY) -> None:
    """Run an aggregating stream over everything available now, then stop; progress and state are
    kept in ``checkpoint`` so the next run resumes after the last committed batch. With the ``keys`` of the
    result, snapshots keep reads short."""
    (query.writeStream.outputMode("update").foreachBatch(changelog_writer(result_path, keys, snapshot_every))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def run_append(query: DataFrame, table_path: str, checkpoint: str) -> None:
    """Run an append-only stream into a Parquet table with the exactly-once file sink."""
    (query.writeStream.outputMode("append").format("parquet").option("path", table_path)
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())


def _latest(spark: SparkSession, result_path: str, keys: list[str], before: int | None = None) -> DataFrame:
    """The latest row of each key: from the newest snapshot (older than batch ``before``) and the batches after it."""
    snapshots = os.path.join(result_path, SNAPSHOTS)
    start = max(_batches(spark, snapshots, before), default=-1)
    later = [os.path.join(result_path, f"batch={i}") for i in _batches(spark, result_path) if i > start]
    parts = [spark.read.option("basePath", result_path).parquet(*later)] if later else []
    if start >= 0:
        parts.append(spark.read.parquet(os.path.join(snapshots, f"batch={start}")).withColumn("batch", F.lit(start)))
    changes = reduce(DataFrame.unionByName, parts)
    values = [c for c in changes.columns if c not in keys and c != "batch"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def read_latest(spark: SparkSession, result_path: str, keys: list[str]) -> DataFrame:
    """The current result: for each key, the row from the latest batch that changed it."""
    return _latest(spark, result_path, keys)

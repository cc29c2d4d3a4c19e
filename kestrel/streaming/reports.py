"""Streaming report definitions: each takes a streaming DataFrame and returns the streaming
result, plus a reader that turns the stored result into the report's rows.

The aggregating reports use no watermark: a late visit still updates its page, visitor or window,
as the reports require. Their state is per key (page, visitor, visitor-page pair, page-window), so
it grows with the number of keys, which is the size of the result itself. The re-delivery dedup
remembers every visit id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import proximity
from kestrel.session import scratch_path
from kestrel.streaming.core import read_latest


def page_visit_counts(visits: DataFrame) -> DataFrame:
    """Running visits per page. -> page_id, access_count"""
    return visits.groupBy(F.col("what_page").alias("page_id")).agg(F.count(F.lit(1)).alias("access_count"))


def read_page_visit_counts(spark: SparkSession, result_path: str) -> DataFrame:
    return read_latest(spark, result_path, ["page_id"])


def visitor_page_counts(visits: DataFrame) -> DataFrame:
    """Running visits per (visitor, page): enough state for exact distinct pages per visitor."""
    return visits.groupBy("by_who", "what_page").agg(F.count(F.lit(1)).alias("visits"))


def read_visitor_activity(spark: SparkSession, result_path: str) -> DataFrame:
    """-> id, total_accesses, distinct_pages"""
    pairs = read_latest(spark, result_path, ["by_who", "what_page"])
    return pairs.groupBy(F.col("by_who").alias("id")).agg(F.sum("visits").cast("long").alias("total_accesses"),
                                                          F.count(F.lit(1)).alias("distinct_pages"))


def first_visit_times(visits: DataFrame) -> DataFrame:
    """Running first and last visit time and visit count per visitor; a late row lowers the first.

    -> id, first_access_time, last_access_time, visits
    """
    return visits.groupBy(F.col("by_who").alias("id")).agg(
        F.min("access_time").alias("first_access_time"), F.max("access_time").alias("last_access_time"),
        F.count(F.lit(1)).alias("visits"))


def read_first_visit_times(spark: SparkSession, result_path: str) -> DataFrame:
    return read_latest(spark, result_path, ["id"])


def window_start(access_time, width: int):
    """Start of the fixed clock window holding the time: windows are 1..width, width+1..2*width, ..."""
    return (F.floor((access_time - 1) / F.lit(width)) * F.lit(width) + 1).cast("long")


def windowed_page_visits(visits: DataFrame, width: int = 10_000) -> DataFrame:
    """Running visits per page and clock window, late rows included. -> what_page, window_start, visit_count"""
    return (visits.groupBy("what_page", window_start(F.col("access_time"), width).alias("window_start"))
            .agg(F.count(F.lit(1)).alias("visit_count")))


def read_windowed_page_visits(spark: SparkSession, result_path: str) -> DataFrame:
    return read_latest(spark, result_path, ["what_page", "window_start"])


def dedup_visits(visits: DataFrame) -> DataFrame:
    """Pass each visit id once, however long ago it first arrived; rows with a NULL id pass through untouched.

    Ids arrive in any order and may be delivered again at any time, so every id is remembered. The state is
    eight bytes and a key for each visit, in the checkpoint and on the executors' disks. Output is append-only.
    """
    with_ids = visits.where(F.col("access_id").isNotNull()).dropDuplicates(["access_id"])
    return with_ids.unionByName(visits.where(F.col("access_id").isNull()))


def friend_counts(friendships: DataFrame) -> DataFrame:
    """Running number of friendships per person; every row counts at both ends. -> id, friend_count"""
    ends = friendships.select(F.explode(F.array("person_a", "person_b")).alias("id"))
    return ends.where(F.col("id").isNotNull()).groupBy("id").agg(F.count(F.lit(1)).alias("friend_count"))


def read_friend_counts(spark: SparkSession, result_path: str, profiles: DataFrame) -> DataFrame:
    """Every member with their current number of friendships, 0 without any. -> id, name, friend_count"""
    counts = read_latest(spark, result_path, ["id"])
    return profiles.select("id", "name").join(counts, "id", "left").fillna(0, ["friend_count"])


def staged_people(spark: SparkSession, people: DataFrame) -> DataFrame:
    """The people table without copies, written once under the checkpoint folder and read back.

    A stream-static join re-runs the static side's plan for every micro-batch; staging the
    deduplicated table first means each batch only scans it (no shuffle), and a row copied many
    times cannot multiply the join output.
    """
    path = scratch_path(spark, "people-staged")
    people.select(*proximity.PERSON_COLUMNS).distinct().write.parquet(path)
    return spark.read.parquet(path)


def exposure_alerts(infected: DataFrame, people: DataFrame, radius: float = 6) -> DataFrame:
    """People within the radius of any reported infected person, with the smallest such id.

    ``people`` should come from ``staged_people``. The streamed reports join it on grid cells (a
    stream-static join; the small micro-batch side is broadcast, so the people table is scanned
    but not shuffled); the running minimum per person absorbs repeated reports.
    -> id, x, y, name, age, infected_id
    """
    pairs = proximity.close_contacts(people, infected, radius, part_rows=None, dedupe_infected=False, dedupe_people=False)
    return pairs.groupBy(*proximity.PERSON_COLUMNS).agg(F.min("infected_id").alias("infected_id"))


def read_exposure_alerts(spark: SparkSession, result_path: str) -> DataFrame:
    return read_latest(spark, result_path, ["id", "x", "y", "name", "age"])

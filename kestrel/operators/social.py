"""Social-network reports over member profiles, friendships and page visits.

A page's id is its owner's profile id. Keys are not enforced in the raw tables, so every join
here states what happens to rows whose key has no partner.

Scale notes: every aggregation is two-phase (partial aggregation before the shuffle), so a page
or person holding a large share of all rows is combined inside each map task before it moves.
Wide joins are pre-aggregated first (visits become distinct (visitor, page) pairs) and are left
to adaptive execution, which broadcasts a side only when its measured size is under the
broadcast threshold and splits skewed partitions otherwise.
"""

from __future__ import annotations

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.session import saved

# The late-visit audit deals blocks of about this many visits over its tasks. A task gets 16 of them on average
# at most; sorting them takes a few hundred megabytes.
ROWS_PER_BLOCK = 100_000
BLOCKS_PER_TASK = 16
SAMPLED_IDS_PER_BLOCK = 20


# ---------------------------------------------------------------------------------------------
# Visit counts and rankings
# ---------------------------------------------------------------------------------------------

def page_visit_counts(access_log: DataFrame) -> DataFrame:
    """Visits per page; every row counts, unvisited pages are absent. -> page_id, access_count"""
    return (access_log.groupBy(F.col("what_page").alias("page_id"))
            .agg(F.count(F.lit(1)).alias("access_count")))


PAGE_VISIT_COUNTS_SQL = """
SELECT what_page AS page_id, count(*) AS access_count FROM access_log GROUP BY what_page
"""


def top_visited_pages(access_log: DataFrame, profiles: DataFrame, n: int = 10, counts: DataFrame | None = None) -> DataFrame:
    """The n most visited pages that have an owner profile, most visits first, lower id on ties.

    The profile join comes before the limit, so ownerless pages take no place in the ranking. ``counts`` are the
    log's ``page_visit_counts``, if they are known already. -> id, name, nationality, access_count
    """
    counts = page_visit_counts(access_log) if counts is None else counts
    owners = profiles.select("id", "name", "nationality")
    joined = counts.join(owners, counts["page_id"] == owners["id"], "inner")
    return (joined.select("id", "name", "nationality", "access_count")
            .orderBy(F.col("access_count").desc(), F.col("id").asc())
            .limit(n))


TOP_VISITED_PAGES_SQL = """
SELECT p.id, p.name, p.nationality, c.access_count
FROM (SELECT what_page, count(*) AS access_count FROM access_log GROUP BY what_page) c
JOIN profiles p ON c.what_page = p.id
ORDER BY c.access_count DESC, p.id ASC
LIMIT 10
"""


def least_visited_pages(access_log: DataFrame, n: int = 10, counts: DataFrame | None = None) -> DataFrame:
    """The n least visited pages among visited pages, owner or not; ``counts`` as in ``top_visited_pages``.

    -> page_id, access_count
    """
    return ((page_visit_counts(access_log) if counts is None else counts)
            .orderBy(F.col("access_count").asc(), F.col("page_id").asc())
            .limit(n))


LEAST_VISITED_PAGES_SQL = """
SELECT what_page AS page_id, count(*) AS access_count FROM access_log GROUP BY what_page
ORDER BY access_count ASC, page_id ASC LIMIT 10
"""


# ---------------------------------------------------------------------------------------------
# Profile reports
# ---------------------------------------------------------------------------------------------

def count_by_nationality(profiles: DataFrame) -> DataFrame:
    """Profiles per exact nationality text; NULLs form one group. -> nationality, profile_count"""
    return profiles.groupBy("nationality").agg(F.count(F.lit(1)).alias("profile_count"))


NATIONALITY_COUNTS_SQL = """
SELECT nationality, count(*) AS profile_count FROM profiles GROUP BY nationality
"""


def profiles_by_nationality(profiles: DataFrame, nationality: str,
                            columns: tuple[str, ...] | None = ("name", "hobby")) -> DataFrame:
    """Profiles whose nationality equals the value exactly (case and spaces matter).

    ``columns=None`` keeps the whole row. The filter is pushed down to the Parquet scan.
    """
    selected = profiles.where(F.col("nationality") == F.lit(nationality))
    return selected if columns is None else selected.select(*columns)


NATIONALITY_MEMBERS_SQL = """
SELECT name, hobby FROM profiles WHERE nationality = 'Aravian'
"""

NATIONALITY_MEMBERS_FULL_ROWS_SQL = """
SELECT id, name, nationality, country_code, hobby FROM profiles WHERE nationality = 'Aravian'
"""


# ---------------------------------------------------------------------------------------------
# Friendship degrees
# ---------------------------------------------------------------------------------------------

def degrees(friendships: DataFrame) -> DataFrame:
    """Occurrences of each id at either end of a friendship, in one scan.

    Repeated and reversed edges each count, a self-loop twice, NULL ends never. -> id, degree
    """
    ends = friendships.select(F.explode(F.array("person_a", "person_b")).alias("id"))
    return (ends.where(F.col("id").isNotNull())
            .groupBy("id").agg(F.count(F.lit(1)).alias("degree")))


FRIENDSHIP_DEGREES_SQL = """
SELECT id, count(*) AS degree FROM (
  SELECT person_a AS id FROM friendships UNION ALL SELECT person_b AS id FROM friendships
) WHERE id IS NOT NULL GROUP BY id
"""


def friend_counts(profiles: DataFrame, friendships: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Degree of every profile, 0 for none; degrees are aggregated before the profile join.

    With ``keep_unknown`` the join is full outer, so ids found only in friendships are kept with
    a NULL name. -> id, name, friend_count
    """
    deg = degrees(friendships).withColumnRenamed("id", "deg_id")
    people = profiles.select("id", "name")
    how = "full" if keep_unknown else "left"
    joined = people.join(deg, people["id"] == deg["deg_id"], how)
    return joined.select(F.coalesce(F.col("id"), F.col("deg_id")).alias("id"), F.col("name"),
                         F.coalesce(F.col("degree"), F.lit(0)).cast("long").alias("friend_count"))


FRIEND_COUNTS_SQL = """
WITH deg AS (
  SELECT id, count(*) AS degree FROM (
    SELECT person_a AS id FROM friendships UNION ALL SELECT person_b AS id FROM friendships
  ) WHERE id IS NOT NULL GROUP BY id)
SELECT p.id, p.name, CAST(coalesce(d.degree, 0) AS BIGINT) AS friend_count
FROM profiles p LEFT JOIN deg d ON p.id = d.id
"""

FRIEND_COUNTS_WITH_UNKNOWN_IDS_SQL = """
WITH deg AS (
  SELECT id, count(*) AS degree FROM (
    SELECT person_a AS id FROM friendships UNION ALL SELECT person_b AS id FROM friendships
  ) WHERE id IS NOT NULL GROUP BY id)
SELECT coalesce(p.id, d.id) AS id, p.name, CAST(coalesce(d.degree, 0) AS BIGINT) AS friend_count
FROM profiles p FULL OUTER JOIN deg d ON p.id = d.id
"""


def above_average_degree(friendships: DataFrame, profiles: DataFrame) -> DataFrame:
    """Profiles whose degree is strictly above the mean degree of every id with an edge.

    The mean is one scalar subquery (sum and count), compared exactly in whole numbers as
    degree * count > sum, so no floating rounding decides a borderline id. -> id, name, friend_count
    """
    deg = degrees(friendships)
    stats = deg.agg(F.sum("degree").cast("decimal(38,0)").alias("total"),
                    F.count(F.lit(1)).cast("decimal(38,0)").alias("ids"))
    total = stats.select("total").scalar()
    ids = stats.select("ids").scalar()
    above = deg.where(F.col("degree").cast("decimal(38,0)") * ids > total)
    people = profiles.select("id", "name")
    return above.join(people, "id", "inner").select("id", "name", F.col("degree").alias("friend_count"))


ABOVE_AVERAGE_FRIENDS_SQL = """
WITH deg AS (
  SELECT id, count(*) AS degree FROM (
    SELECT person_a AS id FROM friendships UNION ALL SELECT person_b AS id FROM friendships
  ) WHERE id IS NOT NULL GROUP BY id)
SELECT d.id, p.name, d.degree AS friend_count
FROM deg d JOIN profiles p ON d.id = p.id
WHERE d.degree > (SELECT avg(degree) FROM deg)
"""


def distinct_friendships(friendships: DataFrame) -> DataFrame:
    """Undirected friendships between two different people, with row count and earliest date.

    -> person_low, person_high, edge_rows, first_since
    """
    edges = friendships.where(F.col("person_a").isNotNull() & F.col("person_b").isNotNull()
                              & (F.col("person_a") != F.col("person_b")))
    return (edges.groupBy(F.least("person_a", "person_b").alias("person_low"),
                          F.greatest("person_a", "person_b").alias("person_high"))
            .agg(F.count(F.lit(1)).alias("edge_rows"), F.min("since").alias("first_since")))


DISTINCT_FRIENDSHIPS_SQL = """
SELECT least(person_a, person_b) AS person_low, greatest(person_a, person_b) AS person_high,
       count(*) AS edge_rows, min(since) AS first_since
FROM friendships
WHERE person_a IS NOT NULL AND person_b IS NOT NULL AND person_a <> person_b
GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------------------------
# Visitor activity
# ---------------------------------------------------------------------------------------------

def visited_pairs(access_log: DataFrame) -> DataFrame:
    """Distinct (visitor, page) pairs with their visit count: the pre-aggregation behind every
    report that only asks whether, or how often, someone visited a page. Hot pages are spread
    because the key is the pair, and repeats collapse inside each map task."""
    return (access_log.groupBy("by_who", "what_page")
            .agg(F.count(F.lit(1)).alias("visits")))


def user_activity(access_log: DataFrame) -> DataFrame:
    """Visits and exact distinct pages per visitor. -> id, total_accesses, distinct_pages

    Exact distinct counting is done as a group-by on (visitor, page) followed by a group-by on
    visitor, so no per-visitor set is ever held in memory.
    """
    pairs = visited_pairs(access_log)
    return (pairs.groupBy(F.col("by_who").alias("id"))
            .agg(F.sum("visits").cast("long").alias("total_accesses"),
                 F.count(F.lit(1)).alias("distinct_pages")))


VISITOR_ACTIVITY_SQL = """
SELECT by_who AS id, count(*) AS total_accesses, count(DISTINCT what_page) AS distinct_pages
FROM access_log GROUP BY by_who
"""


def first_access_after(access_log: DataFrame, profiles: DataFrame, threshold: int = 100000) -> DataFrame:
    """Visitors with a profile whose earliest visit time is strictly above the threshold.

    -> id, name
    """
    first = (access_log.groupBy(F.col("by_who").alias("id"))
             .agg(F.min("access_time").alias("first_time"))
             .where(F.col("first_time") > F.lit(threshold)))
    return first.join(profiles.select("id", "name"), "id", "inner").select("id", "name")


LATE_FIRST_VISIT_SQL = """
SELECT p.id, p.name FROM (
  SELECT by_who, min(access_time) AS first_time FROM access_log GROUP BY by_who
) f JOIN profiles p ON f.by_who = p.id
WHERE f.first_time > 100000
"""


def visits_by_access_type(access_log: DataFrame) -> DataFrame:
    """Visits and distinct visitors per exact access type. -> access_type, visit_count, visitors"""
    per_visitor = (access_log.groupBy("access_type", "by_who")
                   .agg(F.count(F.lit(1)).alias("visits")))
    return (per_visitor.groupBy("access_type")
            .agg(F.sum("visits").cast("long").alias("visit_count"),
                 F.count("by_who").alias("visitors")))


VISITS_BY_ACCESS_TYPE_SQL = """
SELECT access_type, count(*) AS visit_count, count(DISTINCT by_who) AS visitors
FROM access_log GROUP BY access_type
"""


def visits_by_nationality_pair(access_log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Visit counts from each visitor nationality to each page-owner nationality.

    Only visits whose visitor and page both have a profile count. The plan aggregates before
    each join: visits -> (visitor, page) counts -> (visitor, page nationality) counts ->
    (nationality, nationality) counts, so each join moves at most one row per distinct pair.
    -> visitor_nationality, page_nationality, visit_count
    """
    pairs = visited_pairs(access_log)
    page_owner = profiles.select(F.col("id").alias("what_page"), F.col("nationality").alias("page_nationality"))
    by_page_nat = (pairs.join(page_owner, "what_page", "inner")
                   .groupBy("by_who", "page_nationality")
                   .agg(F.sum("visits").alias("visits")))
    visitor = profiles.select(F.col("id").alias("by_who"), F.col("nationality").alias("visitor_nationality"))
    return (by_page_nat.join(visitor, "by_who", "inner")
            .groupBy("visitor_nationality", "page_nationality")
            .agg(F.sum("visits").cast("long").alias("visit_count")))


VISITS_BY_NATIONALITY_PAIR_SQL = """
SELECT v.nationality AS visitor_nationality, o.nationality AS page_nationality, count(*) AS visit_count
FROM access_log a JOIN profiles v ON a.by_who = v.id JOIN profiles o ON a.what_page = o.id
GROUP BY 1, 2
"""


# ---------------------------------------------------------------------------------------------
# Friends never visited
# ---------------------------------------------------------------------------------------------

def _unvisited(pairs: DataFrame, access_log: DataFrame) -> DataFrame:
    """Directed pairs (p, q) with no visit by p to q's page. A NULL q never matches a visit.

    The visit side is reduced to distinct pairs first; its hash partitioning on (by_who,
    what_page) is the one the anti-join needs, so that side is shuffled once.
    """
    visits = access_log.select("by_who", "what_page").distinct()
    cond = (pairs["p"] == visits["by_who"]) & (pairs["q"] == visits["what_page"])
    return pairs.join(visits, cond, "left_anti")


def unvisited_friends_directed(friendships: DataFrame, access_log: DataFrame, profiles: DataFrame) -> DataFrame:
    """Members (person_a side only) with a listed friend whose page they never visited. -> id, name"""
    pairs = friendships.select(F.col("person_a").alias("p"), F.col("person_b").alias("q"))
    people = _unvisited(pairs, access_log).select(F.col("p").alias("id")).distinct()
    return people.join(profiles.select("id", "name"), "id", "inner")


UNVISITED_FRIENDS_DIRECTED_SQL = """
SELECT p.id, p.name FROM profiles p WHERE p.id IN (
  SELECT f.person_a FROM friendships f
  WHERE NOT EXISTS (SELECT 1 FROM access_log a WHERE a.by_who = f.person_a AND a.what_page = f.person_b)
)
"""


def unvisited_friends_symmetric(friendships: DataFrame, access_log: DataFrame, profiles: DataFrame) -> DataFrame:
    """People with a friend, in either direction, whose page they never visited.

    Each edge is exploded into both directed pairs in one scan. People without a profile are kept
    with a NULL name. -> id, name
    """
    both = friendships.select(F.explode(F.array(
        F.struct(F.col("person_a").alias("p"), F.col("person_b").alias("q")),
        F.struct(F.col("person_b").alias("p"), F.col("person_a").alias("q")))).alias("e"))
    pairs = both.select("e.p", "e.q").where(F.col("p").isNotNull())
    people = _unvisited(pairs, access_log).select(F.col("p").alias("id")).distinct()
    return people.join(profiles.select("id", "name"), "id", "left")


UNVISITED_FRIENDS_SYMMETRIC_SQL = """
WITH pairs AS (
  SELECT person_a AS p, person_b AS q FROM friendships
  UNION ALL SELECT person_b AS p, person_a AS q FROM friendships),
ids AS (
  SELECT DISTINCT p AS id FROM pairs
  WHERE p IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM access_log a WHERE a.by_who = pairs.p AND a.what_page = pairs.q))
SELECT ids.id, pr.name FROM ids LEFT JOIN profiles pr ON ids.id = pr.id
"""


def friend_page_visit_share(friendships: DataFrame, access_log: DataFrame) -> DataFrame:
    """Distinct friends per person and how many of those friends' pages the person visited.

    -> id, friends, visited_friends
    """
    edges = friendships.where(F.col("person_a").isNotNull() & F.col("person_b").isNotNull()
                              & (F.col("person_a") != F.col("person_b")))
    both = edges.select(F.explode(F.array(
        F.struct(F.col("person_a").alias("p"), F.col("person_b").alias("q")),
        F.struct(F.col("person_b").alias("p"), F.col("person_a").alias("q")))).alias("e"))
    pairs = both.select("e.p", "e.q").distinct()
    visits = (access_log.select(F.col("by_who").alias("p"), F.col("what_page").alias("q")).distinct()
              .withColumn("seen", F.lit(1)))
    marked = pairs.join(visits, ["p", "q"], "left")
    return (marked.groupBy(F.col("p").alias("id"))
            .agg(F.count(F.lit(1)).alias("friends"), F.count("seen").alias("visited_friends")))


FRIEND_PAGE_VISIT_SHARE_SQL = """
WITH pairs AS (
  SELECT DISTINCT p, q FROM (
    SELECT person_a AS p, person_b AS q FROM friendships
    WHERE person_a IS NOT NULL AND person_b IS NOT NULL AND person_a <> person_b
    UNION ALL
    SELECT person_b AS p, person_a AS q FROM friendships
    WHERE person_a IS NOT NULL AND person_b IS NOT NULL AND person_a <> person_b)),
visits AS (SELECT DISTINCT by_who, what_page FROM access_log)
SELECT pairs.p AS id, count(*) AS friends, count(visits.by_who) AS visited_friends
FROM pairs LEFT JOIN visits ON pairs.p = visits.by_who AND pairs.q = visits.what_page
GROUP BY pairs.p
"""


# ---------------------------------------------------------------------------------------------
# Log hygiene
# ---------------------------------------------------------------------------------------------

def access_log_dedup(access_log: DataFrame) -> DataFrame:
    """One row per distinct access-log row (all five columns, NULL equal to NULL)."""
    return access_log.distinct()


ACCESS_LOG_DEDUP_SQL = """
SELECT DISTINCT access_id, by_who, what_page, access_type, access_time FROM access_log
"""


def late_visits(access_log: DataFrame, limit: int = 100000, blocks: int | None = None) -> DataFrame:
    """Visits whose time is more than ``limit`` behind the largest time seen earlier in arrival
    (access_id) order. -> access_id, by_who, what_page, access_time, lateness

    A running maximum over all ids would need one ordered partition, so the ids are cut into
    ``blocks`` contiguous runs (default: one per ROWS_PER_BLOCK rows), and a larger log gets more
    tasks, so that the memory of one task stays bounded. The cuts come from a sample, which decides only how even the blocks are.
    Each block's maximum and a prefix maximum over the block table (two rows per block) give the
    largest time before a block; a window inside the block adds the ids between. Rows that can
    neither be late nor raise that maximum are left out before the shuffle.

    Every cut is an id that forms a block of its own, and a hot id always becomes a cut. Its rows
    need no window, so they stay where they are read, and its copies collapse inside each map task.
    """
    spark = access_log.sparkSession
    rows = (access_log.where(F.col("access_id").isNotNull())
            .select("access_id", "by_who", "what_page", "access_time"))
    total, first_id = rows.agg(F.count(F.lit(1)), F.min("access_id")).first()
    n = blocks or max(1, -(-total // ROWS_PER_BLOCK))
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-n // BLOCKS_PER_TASK))
    share = min(1.0, SAMPLED_IDS_PER_BLOCK * n / max(total, 1))
    sampled = np.sort(rows.select("access_id").sample(share, seed=1).toPandas()["access_id"].to_numpy(np.int64))
    step = max(1, len(sampled) // n)
    # The first id is a cut too: nothing comes before it, and the window's "id - 1" could overflow there.
    cuts = np.unique(np.append(sampled[step::step], first_id or 0).astype(np.int64))
    # Bucketizer compares doubles, which may round large ids; the comparison with the cut itself is exact.
    cuts = cuts[np.unique(cuts.astype(float), return_index=True)[1]]
    bucketizer = Bucketizer(splits=[-np.inf, *cuts.astype(float).tolist(), np.inf], inputCol="access_id", outputCol="bucket")
    cut = F.get(F.lit(cuts), F.col("bucket").cast("int") - 1)
    side = F.when(F.col("access_id") < cut, 0).when(F.col("access_id") == cut, 1).otherwise(2)
    placed = (bucketizer.transform(rows)
              .withColumn("block", F.col("bucket").cast("long") * 3 + side).drop("bucket"))
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    times = placed.groupBy("block").agg(F.max("access_time").alias("block_max"), F.min("access_id").alias("cut"))
    block_times = saved(times.withColumn("prior_max", F.max("block_max").over(before)), "late-visits")

    behind = F.col("seen") - F.col("access_time")
    report = ["access_id", "by_who", "what_page", "access_time", "lateness"]
    is_cut = F.col("block") % 3 == 1
    at_cuts = (rows.join(F.broadcast(block_times.where(is_cut).select(F.col("cut").alias("access_id"),
                                                                      F.col("prior_max").alias("seen"))), "access_id")
               .where(behind > limit).withColumn("lateness", behind).select(*report).distinct())

    may_raise = F.col("prior_max").isNull() | (F.col("access_time") > F.col("prior_max"))
    may_be_late = F.greatest("prior_max", "block_max") - F.col("access_time") > limit
    inside = Window.partitionBy("block").orderBy("access_id").rangeBetween(Window.unboundedPreceding, -1)
    between_cuts = (placed.where(~is_cut).join(F.broadcast(block_times.drop("cut")), "block")
                    .where(may_raise | may_be_late).repartition(tasks, "block")
                    .withColumn("seen", F.greatest("prior_max", F.max("access_time").over(inside)))
                    .where(behind > limit).withColumn("lateness", behind)
                    # Copies share a block, so this needs no further shuffle.
                    .select("block", *report).distinct().select(*report))
    return between_cuts.unionByName(at_cuts)


LATE_VISIT_AUDIT_SQL = """
SELECT DISTINCT access_id, by_who, what_page, access_time, seen - access_time AS lateness FROM (
  SELECT *, max(access_time) OVER (ORDER BY access_id
         RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
  FROM access_log WHERE access_id IS NOT NULL)
WHERE seen - access_time > 100000
"""


# ---------------------------------------------------------------------------------------------
# Bounded-memory estimates for very large logs
# ---------------------------------------------------------------------------------------------

def approx_user_activity(access_log: DataFrame, log_buckets: int = 12) -> DataFrame:
    """Visits (exact) and a HyperLogLog estimate of distinct pages per visitor.

    A visitor's sketch grows with the pages seen, up to 2^``log_buckets`` buckets, so most visitors' stay
    small and none grows without bound. The error is about 1.04 / sqrt(2^log_buckets). -> id, total_accesses, distinct_pages
    """
    return (access_log.groupBy(F.col("by_who").alias("id"))
            .agg(F.count(F.lit(1)).alias("total_accesses"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("what_page", F.lit(log_buckets))).alias("distinct_pages")))


def heavy_hitter_pages(access_log: DataFrame, share: float = 0.01) -> DataFrame:
    """Pages holding at least ``share`` of all visits, with their exact visit counts.

    Per-page counts are combined inside each map task before the shuffle, so a page with a large
    share of the log costs one row per task; the total is one scalar subquery. -> page_id, visit_count
    """
    counts = page_visit_counts(access_log)
    total = access_log.agg(F.count(F.lit(1))).scalar()
    return (counts.where(F.col("access_count") >= total * F.lit(share))
            .select("page_id", F.col("access_count").alias("visit_count")))


HEAVY_HITTER_PAGES_SQL = """
SELECT what_page AS page_id, count(*) AS visit_count FROM access_log GROUP BY what_page
HAVING count(*) >= 0.01 * (SELECT count(*) FROM access_log)
"""

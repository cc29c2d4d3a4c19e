"""Graph measures over friendships and page visits: friends in common, and the importance of pages.

Members with very many friends and pages with very many visits are normal here, so no step gathers all
neighbours of a member or page in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.operators.social import distinct_friendships
from kestrel.session import checkpoint_root

LINK_PARTS = 8


def mutual_friend_counts(friendships: DataFrame) -> DataFrame:
    """For every two friends, how many third people are friends of both.

    Every friendship points from the person with fewer friends to the one with more (the larger id on a tie). Of
    m friendships, at most sqrt(2m) then start at one person, whoever they are, so these lists stay short: someone
    whom a third of all people know has mostly friendships that end there. Three people who know each other
    are found once: the one with the fewest friends tells each person on their list who comes later on it, and
    that person looks for them on their own list. -> person_low, person_high, mutual_friends
    """
    checkpoint_root(friendships.sparkSession)
    pairs = distinct_friendships(friendships).select("person_low", "person_high").checkpoint()
    friends = (pairs.select(F.explode(F.array("person_low", "person_high")).alias("person"))
               .groupBy("person").agg(F.count(F.lit(1)).alias("friends")))
    low = friends.select(F.col("person").alias("person_low"), F.col("friends").alias("low_friends"))
    high = friends.select(F.col("person").alias("person_high"), F.col("friends").alias("high_friends"))
    forward = F.col("low_friends") <= F.col("high_friends")
    edges = pairs.join(low, "person_low").join(high, "person_high").select(
        F.when(forward, F.col("person_low")).otherwise(F.col("person_high")).alias("first"),
        F.when(forward, F.col("person_high")).otherwise(F.col("person_low")).alias("second"),
        F.greatest("low_friends", "high_friends").alias("friends")).checkpoint()
    # Nobody is NULL here. Spark adds this condition to one of the two uses of the lists; with it in both, they share a shuffle.
    known = (edges.where("first IS NOT NULL").groupBy("first")
             .agg(F.sort_array(F.collect_list(F.struct("friends", "second"))).alias("known"))
             .select("first", F.col("known.second").alias("known")))
    told = (known.select("first", "known", F.posexplode("known").alias("place", "second"))
            .select("first", "second", F.slice("known", F.col("place") + 2, F.size("known")).alias("later")))
    of_second = known.select(F.col("first").alias("second"), F.col("known").alias("known_to_second"))
    # A friendship that closes no group of three stays as one row with a NULL third, which counts as 0.
    closed = told.join(of_second, "second", "left").select(
        "first", "second", F.explode_outer(F.array_intersect("later", "known_to_second")).alias("third"))
    sides = F.array(*[F.struct(F.least(a, b).alias("person_low"), F.greatest(a, b).alias("person_high"))
                      for a, b in (("first", "second"), ("first", "third"), ("second", "third"))])
    # least and greatest skip NULL, so a side that ends at a NULL third has the same person twice.
    return (closed.select("third", F.explode(sides).alias("pair")).select("pair.*", "third").where("person_low < person_high")
            .groupBy("person_low", "person_high").agg(F.count("third").alias("mutual_friends")))


MUTUAL_FRIEND_COUNTS_SQL = """
WITH pairs AS (
  SELECT DISTINCT least(person_a, person_b) AS person_low, greatest(person_a, person_b) AS person_high
  FROM friendships WHERE person_a <> person_b),
friends AS (
  SELECT person_low AS person, person_high AS friend FROM pairs UNION ALL SELECT person_high, person_low FROM pairs),
shared AS (
  SELECT p.person_low, p.person_high, count(*) AS n
  FROM pairs p JOIN friends a ON a.person = p.person_low JOIN friends b ON b.person = p.person_high AND b.friend = a.friend
  GROUP BY ALL)
SELECT p.person_low, p.person_high, coalesce(s.n, 0) AS mutual_friends
FROM pairs p LEFT JOIN shared s USING (person_low, person_high)
"""


def page_rank(pages: DataFrame, links: DataFrame, damping: float = 0.85, relative_error: float = 1e-4) -> DataFrame:
    """PageRank of ``pages`` (page_id) over distinct ``links`` (source, target) between them.

    A page without links passes its rank on to all pages alike. Rounds go on until every rank is proven to be
    within ``relative_error`` of the exact solution. The solution is what (1 - damping) / number of pages adds up to
    when every page passes it on for ever. So if a round changes no rank by more than ``relative_error`` times
    that amount, all later changes of a rank add up to at most ``relative_error`` times the rank.
    Each round saves its ranks, so lost executors cost one round at most. -> page_id, rank
    """
    spark = pages.sparkSession
    checkpoint_root(spark)
    # Partitioned once by source: the rounds move ranks to the links, never the links. The links of one page lie
    # in several parts, as one visitor may have seen a large share of all pages. Each part is one row with a list,
    # so a round joins and sorts pages and not links.
    part = F.pmod(F.xxhash64("target"), F.lit(LINK_PARTS))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = links.withColumn("part", part).repartition(tasks, "source", "part").groupBy("source", "part").agg(F.collect_list("target").alias("targets")).persist()
    try:
        counts = links.groupBy(F.col("source").alias("page_id")).agg(F.sum(F.size("targets")).alias("links"))
        ranks = pages.join(counts, "page_id", "left").withColumn("rank", F.lit(1.0)).checkpoint()
        n, unlinked = ranks.agg(F.count(F.lit(1)), F.count(F.when(F.col("links").isNull(), 1))).first()
        ranks, unlinked, change = ranks.withColumn("rank", F.lit(1.0 / max(n, 1))), unlinked / max(n, 1), 1.0
        while n and change > relative_error * (1 - damping) / n:
            shares = ranks.where(F.col("links").isNotNull()).select(
                F.col("page_id").alias("source"), (F.col("rank") / F.col("links")).alias("share"),
                F.explode(F.sequence(F.lit(0), F.lit(LINK_PARTS - 1)).cast("array<long>")).alias("part"))
            received = (links.join(shares, ["source", "part"]).select(F.explode("targets").alias("page_id"), "share").groupBy("page_id")
                        .agg(F.sum("share").alias("received")))
            rank = F.lit((1 - damping) / n + damping * unlinked / n) + damping * F.coalesce("received", F.lit(0.0))
            moved = ranks.join(received, "page_id", "left").select(
                "page_id", "links", rank.alias("rank"), F.abs(rank - F.col("rank")).alias("change")).checkpoint()
            change, unlinked = moved.agg(
                F.max("change"), F.coalesce(F.sum(F.when(F.col("links").isNull(), F.col("rank"))), F.lit(0.0))).first()
            ranks = moved.drop("change")
        return ranks.select("page_id", "rank")
    finally:
        links.unpersist()


def visited_page_rank(access_log: DataFrame, damping: float = 0.85, relative_error: float = 1e-4) -> DataFrame:
    """Importance of members' pages, where a visit from an important member's page counts for more.

    A page links to every other page that its owner visited; repeated visits give one link. All ids in the log
    have a page, with or without a profile. -> page_id, rank
    """
    visits = access_log.select("by_who", "what_page").distinct()
    pages = visits.select(F.explode(F.array("by_who", "what_page")).alias("page_id")).where("page_id IS NOT NULL").distinct()
    links = visits.where("by_who <> what_page").select(F.col("by_who").alias("source"), F.col("what_page").alias("target"))
    return page_rank(pages, links, damping, relative_error)

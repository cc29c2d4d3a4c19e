"""Social reports against DuckDB on the shared tables, plus small hand-built cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kestrel.operators import social
from kestrel.sources.tables import load_table
from tests.conftest import assert_same_rows

CASES = [
    ("page_visit_counts", lambda t: social.page_visit_counts(t["access_log"]), social.PAGE_VISIT_COUNTS_SQL, False),
    ("top_visited_pages", lambda t: social.top_visited_pages(t["access_log"], t["profiles"]),
     social.TOP_VISITED_PAGES_SQL, True),
    ("least_visited_pages", lambda t: social.least_visited_pages(t["access_log"]),
     social.LEAST_VISITED_PAGES_SQL, True),
    ("nationality_counts", lambda t: social.count_by_nationality(t["profiles"]), social.NATIONALITY_COUNTS_SQL, False),
    ("nationality_members", lambda t: social.profiles_by_nationality(t["profiles"], "Aravian"),
     social.NATIONALITY_MEMBERS_SQL, False),
    ("nationality_full_rows", lambda t: social.profiles_by_nationality(t["profiles"], "Aravian", None),
     social.NATIONALITY_MEMBERS_FULL_ROWS_SQL, False),
    ("degrees", lambda t: social.degrees(t["friendships"]), social.FRIENDSHIP_DEGREES_SQL, False),
    ("friend_counts", lambda t: social.friend_counts(t["profiles"], t["friendships"]), social.FRIEND_COUNTS_SQL, False),
    ("friend_counts_unknown", lambda t: social.friend_counts(t["profiles"], t["friendships"], keep_unknown=True),
     social.FRIEND_COUNTS_WITH_UNKNOWN_IDS_SQL, False),
    ("above_average", lambda t: social.above_average_degree(t["friendships"], t["profiles"]),
     social.ABOVE_AVERAGE_FRIENDS_SQL, False),
    ("distinct_friendships", lambda t: social.distinct_friendships(t["friendships"]),
     social.DISTINCT_FRIENDSHIPS_SQL, False),
    ("user_activity", lambda t: social.user_activity(t["access_log"]), social.VISITOR_ACTIVITY_SQL, False),
    ("late_first_visit", lambda t: social.first_access_after(t["access_log"], t["profiles"]),
     social.LATE_FIRST_VISIT_SQL, False),
    ("by_access_type", lambda t: social.visits_by_access_type(t["access_log"]), social.VISITS_BY_ACCESS_TYPE_SQL, False),
    ("nationality_pair", lambda t: social.visits_by_nationality_pair(t["access_log"], t["profiles"]),
     social.VISITS_BY_NATIONALITY_PAIR_SQL, False),
    ("unvisited_directed", lambda t: social.unvisited_friends_directed(t["friendships"], t["access_log"], t["profiles"]),
     social.UNVISITED_FRIENDS_DIRECTED_SQL, False),
    ("unvisited_symmetric", lambda t: social.unvisited_friends_symmetric(t["friendships"], t["access_log"], t["profiles"]),
     social.UNVISITED_FRIENDS_SYMMETRIC_SQL, False),
    ("friend_visit_share", lambda t: social.friend_page_visit_share(t["friendships"], t["access_log"]),
     social.FRIEND_PAGE_VISIT_SHARE_SQL, False),
    ("dedup", lambda t: social.access_log_dedup(t["access_log"]), social.ACCESS_LOG_DEDUP_SQL, False),
    ("late_visits", lambda t: social.late_visits(t["access_log"]), social.LATE_VISIT_AUDIT_SQL, False),
    ("late_visits_many_blocks", lambda t: social.late_visits(t["access_log"], blocks=97),
     social.LATE_VISIT_AUDIT_SQL, False),
]


def _tables(spark, base):
    return {n: load_table(spark, base, n) for n in ("profiles", "friendships", "access_log")}


@pytest.mark.parametrize("name,build,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_social_matches_sql(spark, sf_dir, name, build, sql, ordered):
    assert_same_rows(build(_tables(spark, sf_dir)), sql, sf_dir, ordered)


@pytest.mark.parametrize("name,build,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_social_matches_sql_on_odd_rows(spark, odd_dir, name, build, sql, ordered):
    assert_same_rows(build(_tables(spark, odd_dir)), sql, odd_dir, ordered)


def test_social_golden_case(spark):
    profiles = spark.createDataFrame(
        [(1, "ANN", "North", None, None), (2, "BOB", "North", None, None), (3, "CYD", "Far North", None, None),
         (4, "DEE", "South", None, None), (5, "ANN", "South", None, None)],
        "id BIGINT, name STRING, nationality STRING, country_code INT, hobby STRING")
    friendships = spark.createDataFrame([(1, 1, 2), (2, 1, 3), (3, 2, 1), (4, 4, 9)],
                                        "friendship_id BIGINT, person_a BIGINT, person_b BIGINT") \
        .selectExpr("*", "CAST(NULL AS BIGINT) AS since", "CAST(NULL AS STRING) AS description")
    visits = spark.createDataFrame(
        [(1, 1, 2, 50), (2, 1, 2, 200000), (3, 1, 3, 300000), (4, 2, 1, 100000), (5, 4, 2, 100001), (6, 4, 8, 400000)],
        "access_id BIGINT, by_who BIGINT, what_page BIGINT, access_time BIGINT") \
        .selectExpr("access_id", "by_who", "what_page", "CAST(NULL AS STRING) AS access_type", "access_time")

    def ids(df, col="id"):
        return sorted(r[col] for r in df.collect())

    assert ids(social.profiles_by_nationality(profiles, "North", None)) == [1, 2]
    assert {r.page_id: r.access_count for r in social.page_visit_counts(visits).collect()} == {1: 1, 2: 3, 3: 1, 8: 1}
    assert [r.id for r in social.top_visited_pages(visits, profiles).collect()] == [2, 1, 3]
    assert [r.page_id for r in social.least_visited_pages(visits, 3).collect()] == [1, 3, 8]
    assert {r.id: r.degree for r in social.degrees(friendships).collect()} == {1: 3, 2: 2, 3: 1, 4: 1, 9: 1}
    assert {r.id: r.friend_count for r in social.friend_counts(profiles, friendships).collect()} == \
        {1: 3, 2: 2, 3: 1, 4: 1, 5: 0}
    assert {r.id: (r.total_accesses, r.distinct_pages) for r in social.user_activity(visits).collect()} == \
        {1: (3, 2), 2: (1, 1), 4: (2, 2)}
    assert ids(social.first_access_after(visits, profiles)) == [4]
    assert ids(social.above_average_degree(friendships, profiles)) == [1, 2]
    assert ids(social.unvisited_friends_directed(friendships, visits, profiles)) == [4]
    symmetric = {r.id: r.name for r in social.unvisited_friends_symmetric(friendships, visits, profiles).collect()}
    assert symmetric == {3: "CYD", 4: "DEE", 9: None}


def test_late_visits_with_a_hot_id(spark):
    # Made-up log: id 5 is delivered 300 times with different times, plus ordinary ids around it.
    rows = [(i, i % 7, i % 11, "glance", t) for i, t in [(1, 10), (2, 500_000), (3, 20), (4, 900_000)]]
    rows += [(5, k % 13, k % 17, "glance", 1_000 * k) for k in range(300)]
    rows += [(6, 1, 2, "glance", 100), (7, 1, 2, "glance", 950_000), (None, 3, 3, "glance", 1), (8, 1, 1, "glance", 5)]
    log = spark.createDataFrame(rows, "access_id BIGINT, by_who BIGINT, what_page BIGINT, access_type STRING, "
                                      "access_time BIGINT")
    expected = set()
    ids = [r for r in rows if r[0] is not None]
    for r in ids:
        earlier = [o[4] for o in ids if o[0] < r[0]]
        if earlier and max(earlier) - r[4] > 100_000:
            expected.add((r[0], r[1], r[2], r[4], max(earlier) - r[4]))
    for blocks in (1, 2, 3, 5):
        got = {tuple(r) for r in social.late_visits(log, blocks=blocks).collect()}
        assert got == expected


def test_late_visits_deal_a_larger_log_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(social, "ROWS_PER_BLOCK", 100, raising=False)
    monkeypatch.setattr(social, "BLOCKS_PER_TASK", 1, raising=False)
    # Made-up log: after the first visit, every one is late.
    log = spark.range(1, 8001).selectExpr("id AS access_id", "id % 7 AS by_who", "id % 5 AS what_page",
                                          "'glance' AS access_type", "if(id = 1, 900000, id) AS access_time")
    tasks = social.late_visits(log).groupBy(F.spark_partition_id()).count().collect()
    assert sum(r["count"] for r in tasks) == 7999
    assert max(r["count"] for r in tasks) <= 1000


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_approx_activity_keeps_exact_totals_and_close_distinct_counts(spark, folder, request):
    visits = load_table(spark, request.getfixturevalue(folder), "access_log")
    exact = {r.id: (r.total_accesses, r.distinct_pages) for r in social.user_activity(visits).collect()}
    approx = {r.id: (r.total_accesses, r.distinct_pages) for r in social.approx_user_activity(visits).collect()}
    assert approx.keys() == exact.keys()
    for key, (total, distinct) in exact.items():
        assert approx[key][0] == total
        assert abs(approx[key][1] - distinct) <= 0.1 * distinct


def test_heavy_hitters_with_a_page_holding_a_third_of_visits(spark):
    # Made-up log: page 1 takes 400 of 1,200 visits, page 2 exactly 1 %, the rest are spread thin.
    rows = [(i, i % 50, 1, "glance", i) for i in range(400)]
    rows += [(400 + i, 7, 2, "glance", i) for i in range(12)]
    rows += [(412 + i, i % 30, 100 + i % 788, "read", i) for i in range(788)]
    log = spark.createDataFrame(rows, "access_id BIGINT, by_who BIGINT, what_page BIGINT, access_type STRING, "
                                      "access_time BIGINT").repartition(6)
    got = {r.page_id: r.visit_count for r in social.heavy_hitter_pages(log).collect()}
    assert got == {1: 400, 2: 12}


def test_late_visits_with_sparse_ids(spark):
    import random
    rng = random.Random(9)
    # Made-up log with ids spread over the whole 63-bit range (arrival order is id order).
    ids = sorted(rng.sample(range(1, 2**62), 300))
    rows = [(a, a % 7, a % 5, "glance", rng.randrange(0, 1_000_000)) for a in ids]
    log = spark.createDataFrame(rows, "access_id BIGINT, by_who BIGINT, what_page BIGINT, access_type STRING, "
                                      "access_time BIGINT").repartition(4)
    expected = set()
    best = None
    for a, who, page, _, t in rows:
        if best is not None and best - t > 100_000:
            expected.add((a, who, page, t, best - t))
        best = t if best is None else max(best, t)
    for blocks in (1, 6):
        assert {tuple(r) for r in social.late_visits(log, blocks=blocks).collect()} == expected

"""Properties that hold for any input: sums, containments, monotone cost and repartitioning."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from kestrel.operators import clustering as km
from kestrel.operators import proximity, social
from kestrel.sources.tables import load_table

DIRS = ["sf_dir", "odd_dir"]


def _rows(df) -> list[tuple]:
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("folder", DIRS)
def test_degrees_sum_to_the_number_of_edge_ends(spark, folder, request):
    edges = load_table(spark, request.getfixturevalue(folder), "friendships")
    ends = edges.selectExpr("count(person_a) + count(person_b) AS n").collect()[0].n
    total = social.degrees(edges).selectExpr("sum(degree) AS s").collect()[0].s
    assert total == ends


@pytest.mark.parametrize("folder", DIRS)
def test_one_way_unvisited_friends_are_among_the_both_way_ones(spark, folder, request):
    base = request.getfixturevalue(folder)
    edges, visits, profiles = (load_table(spark, base, t) for t in ("friendships", "access_log", "profiles"))
    one_way = {r.id for r in social.unvisited_friends_directed(edges, visits, profiles).collect()}
    both_ways = {r.id for r in social.unvisited_friends_symmetric(edges, visits, profiles).collect()}
    assert one_way <= both_ways


def test_kmeans_cost_never_rises(spark, sf_dir):
    points = load_table(spark, sf_dir, "points")
    run = km.kmeans(points, 5, max_rounds=8)
    costs = [r.cost for r in km.costs_by_round(points, run, first_round=0).orderBy("round").collect()]
    assert all(later <= earlier * (1 + 1e-12) for earlier, later in zip(costs, costs[1:]))


@pytest.mark.parametrize("folder", DIRS)
def test_reports_survive_repartitioning(spark, folder, request):
    base = request.getfixturevalue(folder)
    edges, visits, profiles = (load_table(spark, base, t) for t in ("friendships", "access_log", "profiles"))
    reshuffled = [t.repartition(7, "by_who") if "by_who" in t.columns else t.repartition(5) for t in
                  (edges, visits, profiles)]
    for build in (lambda e, v, p: social.friend_counts(p, e), lambda e, v, p: social.user_activity(v),
                  lambda e, v, p: social.late_visits(v), lambda e, v, p: social.friend_page_visit_share(e, v),
                  lambda e, v, p: social.visits_by_nationality_pair(v, p)):
        assert _rows(build(edges, visits, profiles)) == _rows(build(*reshuffled))


coordinates = st.integers(min_value=-20, max_value=20)
people_rows = st.lists(st.tuples(coordinates, coordinates), min_size=1, max_size=40)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(points=people_rows, infected_count=st.integers(min_value=1, max_value=6),
       radius=st.sampled_from([0, 1, 2.5, 6]))
def test_grid_join_equals_brute_force(spark, points, infected_count, radius):
    rows = [(f"p{i:02d}", x, y, None, None) for i, (x, y) in enumerate(points)]
    people = spark.createDataFrame(rows, "id STRING, x BIGINT, y BIGINT, name STRING, age BIGINT")
    sick = rows[:infected_count]
    infected = spark.createDataFrame([(i, x, y) for i, x, y, _, _ in sick], "id STRING, x BIGINT, y BIGINT")
    got = {(r.id, r.infected_id) for r in proximity.close_contacts(people, infected, radius).collect()}
    want = {(a, b) for a, ax, ay, _, _ in rows for b, bx, by, _, _ in sick
            if a != b and (ax - bx) ** 2 + (ay - by) ** 2 <= radius ** 2}
    assert got == want

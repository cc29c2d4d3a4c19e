"""Friends in common against SQL and plain Python; page ranks against the solved equations."""

from __future__ import annotations

import os
import random
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from kestrel.operators import graph
from kestrel.plans import social
from tests.conftest import assert_same_rows, data_root

FRIENDSHIPS = "friendship_id long, person_a long, person_b long, since long, description string"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mutual_friends_of_the_tables(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(social.mutual_friend_counts(spark, base), graph.MUTUAL_FRIEND_COUNTS_SQL, base)


def test_mutual_friends_of_a_hub(spark):
    rng = random.Random(6)
    # Person 0 knows everybody, which is a third of all friendships.
    rows = [(0, i) for i in range(1, 300)] + [tuple(rng.sample(range(1, 300), 2)) for _ in range(600)]
    rows += [(5, 5), (7, None), (None, 7), rows[0], rows[1][::-1]]
    frame = spark.createDataFrame([(i, a, b, None, None) for i, (a, b) in enumerate(rows)], FRIENDSHIPS)
    pairs = {tuple(sorted(r)) for r in rows if None not in r and r[0] != r[1]}
    friends = {i: {b for p in pairs if i in p for b in p if b != i} for i in range(300)}
    found = {(r.person_low, r.person_high): r.mutual_friends for r in graph.mutual_friend_counts(frame).collect()}
    assert found == {(a, b): len(friends[a] & friends[b]) for a, b in pairs}
    triangles = sum(b in friends[a] and c in friends[a] and c in friends[b] for a, b, c in combinations(range(60), 3))
    assert triangles and sum(found.values()) % 3 == 0
    assert graph.mutual_friend_counts(frame.limit(0)).collect() == []


def test_mutual_friends_of_repeated_and_missing_rows(spark):
    # 1, 2 and 3 know each other; 3 and 4 know each other only; NULL is nobody.
    rows = [(1, 2), (2, 1), (1, 2), (2, 3), (3, 1), (3, 4), (4, 4), (None, 4), (1, None), (None, None)]
    frame = spark.createDataFrame([(None, a, b, None, None) for a, b in rows], FRIENDSHIPS)
    assert sorted(map(tuple, graph.mutual_friend_counts(frame).collect())) == [(1, 2, 1), (1, 3, 1), (2, 3, 1), (3, 4, 0)]


def test_mutual_friends_take_three_shuffles_after_pointing_friendships(spark):
    frame = spark.createDataFrame([(i, a, b, None, None) for i, (a, b) in enumerate(combinations(range(9), 2))], FRIENDSHIPS)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        counts = graph.mutual_friend_counts(frame)
        assert {r.mutual_friends for r in counts.collect()} == {7}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = counts._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    # The lists of friends, what is told to friends, and the counts. Both uses of the lists read one shuffle.
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "Reused" not in line]
    assert len(shuffles) == 3, plan


def _solved(visits: pd.DataFrame, damping: float = 0.85) -> dict:
    pages = sorted({*visits.by_who, *visits.what_page})
    at = {page: i for i, page in enumerate(pages)}
    links = np.zeros((len(pages), len(pages)))
    for a, b in set(zip(visits.by_who, visits.what_page)):
        if a != b:
            links[at[b], at[a]] = 1
    out = links.sum(0)
    moves = np.where(out > 0, links / np.maximum(out, 1), 1 / len(pages))
    ranks = np.linalg.solve(np.eye(len(pages)) - damping * moves, np.full(len(pages), (1 - damping) / len(pages)))
    return dict(zip(pages, ranks))


def _check(frame, visits):
    rows = frame.collect()
    want = _solved(visits)
    assert len(rows) == len(want) and abs(sum(r["rank"] for r in rows) - 1) < 1e-9
    assert all(abs(r["rank"] / want[r.page_id] - 1) < 1e-4 for r in rows)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_page_rank_of_the_tables(spark, folder):
    base = os.path.join(data_root(), folder)
    visits = pd.read_parquet(os.path.join(base, "access_log.parquet"), columns=["by_who", "what_page"])
    _check(social.visited_page_rank(spark, base), visits)


def test_page_rank_of_slowly_settling_pages(spark):
    # A ring passes ranks on without mixing them, which takes the most rounds; 90 has no links, 91 only its own.
    visits = pd.DataFrame([(i, (i + 1) % 12) for i in range(12)] + [(0, 90), (91, 91), (0, 90)], columns=["by_who", "what_page"])
    frame = spark.createDataFrame(visits)
    _check(graph.visited_page_rank(frame), visits)
    assert graph.visited_page_rank(frame.limit(0)).collect() == []


def test_page_rank_takes_no_more_rounds_for_more_pages(spark, monkeypatch):
    one = [(i, j) for i in range(6) for j in range(6) if (i * j + i) % 4 != 1] + [(0, 6), (6, 1)]
    rounds, save = [], type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda self, *args: rounds.append(1) or save(self, *args))

    def rounds_for(copies):
        rounds.clear()
        visits = pd.DataFrame([(10 * c + a, 10 * c + b) for c in range(copies) for a, b in one], columns=["by_who", "what_page"])
        _check(graph.visited_page_rank(spark.createDataFrame(visits)), visits)
        return len(rounds)

    assert rounds_for(40) <= rounds_for(1) + 1

"""Hard negatives against a full sort of all scores, on made-up vectors."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kestrel.llm.hard_negatives import hard_negatives, whole_components

SCHEMA = "vec_id long, label int, vector array<long>, slot string"


def _expected(rows: dict, step: int) -> set[tuple]:
    out = set()
    for anchor, (label, vector) in rows.items():
        if anchor % step:
            continue
        score = {i: sum(x * y for x, y in zip(vector, v)) for i, (_, v) in rows.items()}
        ranked = sorted(rows, key=lambda i: (-score[i], i))
        for positive in [i for i in ranked if rows[i][0] == label and i != anchor][:5]:
            near = [i for i in ranked if rows[i][0] != label and 80 * score[positive] <= 100 * score[i] <= 100 * score[positive]]
            out |= {(anchor, positive, k, i, score[positive], score[i]) for k, i in enumerate(near[:5], 1)}
    return out


def _found(frame) -> list[tuple]:
    return [tuple(r) for r in frame.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]


# Large components leave the range in which doubles are exact.
@pytest.mark.parametrize("scale", [1, 2**25])
def test_all_scores(spark, monkeypatch, scale):
    monkeypatch.setattr("kestrel.llm.hard_negatives.ROW_BLOCK", 50)
    monkeypatch.setattr("kestrel.llm.hard_negatives.ANCHOR_BLOCK", 7)
    rng = random.Random(5)
    # Small whole numbers give many ties; every third row is the same vector.
    rows = {i: (rng.choice([0, 0, 0, 1, 2]), [scale * x for x in ([1, 2, 3] if i % 3 == 0 else rng.choices(range(-2, 5), k=rng.randint(0, 3)))]) for i in range(240)}
    frame = spark.createDataFrame([(i, label, v, "clash") for i, (label, v) in rows.items()], SCHEMA).repartition(3)
    found = _found(hard_negatives(frame, F.col("vec_id") % 10 == 0))
    assert len(found) == len(set(found)) and set(found) == _expected(rows, 10) and len(found) > 100


def test_odd_rows(spark):
    rows = [(None, 1, [9]), (0, 1, [1]), (0, 1, [1]), (0, 2, [9]), (1, 1, [5]), (2, None, [4]), (3, 2, None), (4, 2, [4]), (5, 3, [3])]
    frame = spark.createDataFrame(rows, "vec_id long, label int, vector array<long>")
    assert _found(hard_negatives(frame, F.col("vec_id") == 0)) == [(0, 1, 1, 4, 5, 4)]
    assert _found(hard_negatives(frame.limit(0), F.col("vec_id") == 0)) == []
    assert _found(hard_negatives(frame, F.col("vec_id") == 4)) == []


def test_whole_components(spark):
    rows = [([0.5, -0.001],), ([],), (None,), ([1.0, None],), ([float("nan")],), ([float("-inf")],)]
    frame = spark.createDataFrame(rows, "v array<float>").select(whole_components(F.col("v")).alias("v"))
    assert [r.v for r in frame.collect()] == [[128, -1], [], None, None, None, None]

"""Dominance counts against SQL over the tables and a comparison of all pairs of made-up rows."""

from __future__ import annotations

import os
import random

import pytest

from kestrel.operators import dominance
from kestrel.plans import retail
from tests.conftest import assert_same_rows, data_root


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_young_customers(spark, folder):
    base = os.path.join(data_root(), folder)
    assert_same_rows(retail.cohort_dominance_counts(spark, base), dominance.COHORT_DOMINANCE_COUNTS_SQL, base)


def test_counts_add_up_to_the_pairs(spark):
    base = os.path.join(data_root(), "sf0.1")
    sums = retail.cohort_dominance_counts(spark, base).selectExpr("sum(dominates)", "sum(dominated_by)").first()
    pairs = retail.cohort_dominance_pairs(spark, base).count()
    assert tuple(sums) == (pairs, pairs) and pairs > 0


# Few rows a block give a grid of many blocks; a third of the rows share a value of each measure.
@pytest.mark.parametrize("block_rows", [1000, 60, 11])
def test_blocks(spark, block_rows):
    rng = random.Random(block_rows)
    common = lambda value: value if rng.random() < 0.65 else 7
    rows = [(i, rng.randint(18, 22), common(rng.random() * 20), common(rng.randint(1, 12))) for i in range(400)]
    frame = spark.createDataFrame([(i, a, float(b), c) for i, a, b, c in rows], "id long, level long, low double, high long")
    over = lambda x, y: x[1] < y[1] and x[2] > y[2] and x[3] < y[3]
    want = {x[0]: (sum(over(x, y) for y in rows), sum(over(y, x) for y in rows)) for x in rows}
    found = dominance.dominance_counts(frame, block_rows).collect()
    assert len(found) == len(rows)
    assert {r.id: (r.dominates, r.dominated_by) for r in found} == want


def test_no_rows(spark):
    assert dominance.dominance_counts(spark.createDataFrame([], "id long, level long, low double, high long")).collect() == []

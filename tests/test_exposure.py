"""Contact steps against a search over all pairs of people."""

from __future__ import annotations

import os
import random

import numpy as np
import pandas as pd
import pytest

from kestrel.operators import exposure
from kestrel.plans import proximity


def _by_search(people: pd.DataFrame, infected: pd.DataFrame, radius: float) -> dict:
    """Breadth-first search in which every new person is compared with everybody not reached yet."""
    found = {row.id: 0 for row in infected.itertuples()}
    frontier = infected[["x", "y"]].drop_duplicates().to_numpy()
    left = people[~people.id.isin(found)].drop_duplicates("id")
    steps = 0
    while len(frontier):
        steps += 1
        place = left[["x", "y"]].to_numpy()
        near = np.zeros(len(left), bool)
        for x, y in frontier:
            near |= (place[:, 0] - x) ** 2 + (place[:, 1] - y) ** 2 <= radius**2
        found |= dict.fromkeys(left.id[near], steps)
        frontier, left = place[near], left[~near]
    return found


def _steps(frame) -> dict:
    rows = frame.collect()
    found = {r.id: r.steps for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tables(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    people, infected = (pd.read_parquet(os.path.join(base, f"{name}.parquet")) for name in ("people", "infected"))
    found = _steps(proximity.exposure_chain_steps(spark, base))
    assert found == _by_search(people, infected, 6) and max(found.values()) > 5
    at_risk = {r.id for r in proximity.people_at_risk(spark, base).collect()}
    assert {i for i, steps in found.items() if steps == 1} == at_risk - set(infected.id)


@pytest.mark.parametrize("radius", [0, 1, 2.5])
def test_small_maps(spark, monkeypatch, radius):
    monkeypatch.setattr(exposure, "TILE_WIDTHS", 4)
    rng = random.Random(int(radius * 10))
    place = lambda: (rng.randint(-15, 15), rng.randint(-15, 15))
    people = pd.DataFrame([(f"p{i}", *place()) for i in range(260)], columns=["id", "x", "y"])
    infected = pd.DataFrame([("p3", *place()), ("elsewhere", 0, 0), ("elsewhere", 0, 0)], columns=["id", "x", "y"])
    rows = spark.createDataFrame(pd.concat([people, people[:40]])), spark.createDataFrame(infected)
    assert _steps(exposure.exposure_steps(*rows, radius)) == _by_search(people, infected, radius)


def test_a_long_chain_through_many_tiles(spark):
    people = spark.range(2000).selectExpr("CAST(id AS STRING) AS id", "id * 6 AS x", "-id AS y")
    infected = people.where("id = '0'")
    assert _steps(exposure.exposure_steps(people, infected, 6.1)) == {str(i): i for i in range(2000)}
    assert _steps(exposure.exposure_steps(people, infected, 6)) == {"0": 0}
    assert _steps(exposure.exposure_steps(people, infected.limit(0), 6)) == {}

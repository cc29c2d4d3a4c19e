"""How far an infection could spread from person to person: contact steps from the nearest infected person.

The contact graph is never written down. People on the same spot are alike, so only distinct positions count,
and each square tile of the map holds a bounded number of them. A tile also gets the positions just outside its
edges, so every pair in contact lies in some tile together. Each round finds the shortest chains inside all tiles
at once and then brings the copies of the positions near edges into line. The rounds follow how often a chain
changes tiles, not how many steps it has.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import floor_div
from kestrel.session import checkpoint_root

# A tile is this many times as wide as the radius.
TILE_WIDTHS = 32
NOT_REACHED = 2**31 - 1


def contacts_within(x: np.ndarray, y: np.ndarray, radius: float) -> tuple[np.ndarray, np.ndarray]:
    """All ordered pairs (i, j) of different positions that are at most ``radius`` apart."""
    order = np.lexsort((y, x))
    firsts, seconds = [], []
    reach = int(radius)
    # Positions are whole numbers, so the possible partners in one column of the map are neighbours in this order.
    keys = (x[order] - x.min(initial=0)) * (span := int(np.ptp(y)) + 2 * reach + 2) + y[order] - y.min(initial=0) + reach
    for dx in range(-reach, reach + 1):
        dy = int((radius**2 - dx**2) ** 0.5)
        low, high = (np.searchsorted(keys, keys + dx * span + d, side) for d, side in ((-dy, "left"), (dy, "right")))
        sizes = high - low
        first = np.repeat(np.arange(len(keys)), sizes)
        second = np.arange(len(first)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(low, sizes)
        firsts.append(first[first != second])
        seconds.append(second[first != second])
    return order[np.concatenate(firsts)], order[np.concatenate(seconds)]


def _shortest_chains(radius: float) -> Callable[[pa.Table], pa.Table]:
    def spread(tile: pa.Table) -> pa.Table:
        steps = tile["steps"].to_numpy().copy()
        if len(steps) and steps.min() < NOT_REACHED:
            source, target = contacts_within(tile["x"].to_numpy(), tile["y"].to_numpy(), radius)
            changed = steps < NOT_REACHED
            while changed.any():
                used = changed[source]
                nearer = steps.copy()
                np.minimum.at(nearer, target[used], steps[source[used]] + 1)
                changed, steps = nearer < steps, nearer
        return tile.select(["x", "y"]).append_column("steps", pa.array(steps))

    return spread


def steps_by_position(positions: DataFrame, radius: float = 6) -> DataFrame:
    """The fewest contacts from each of ``positions`` (x, y, steps) to one with 0 steps: x, y, steps.

    Steps are 0 where a chain starts and NOT_REACHED elsewhere, which also marks what no chain reaches.
    """
    checkpoint_root(positions.sparkSession)
    side = max(1, int(TILE_WIDTHS * radius))
    tiles = lambda axis: F.sequence(floor_div(F.col(axis) - int(radius), side), floor_div(F.col(axis) + int(radius), side))
    known = positions
    while True:
        tiled = known.withColumn("tile_x", F.explode(tiles("x"))).withColumn("tile_y", F.explode(tiles("y")))
        spread = tiled.groupBy("tile_x", "tile_y").applyInArrow(_shortest_chains(radius), "x long, y long, steps int")
        # Where all copies of every position agree, no tile can tell another anything new.
        met = spread.groupBy("x", "y").agg(F.min("steps").alias("steps"), F.max("steps").alias("most")).checkpoint()
        known = met.select("x", "y", "steps")
        if met.where("steps < most").isEmpty():
            return known


def exposure_steps(people: DataFrame, infected: DataFrame, radius: float = 6) -> DataFrame:
    """How many contacts separate each person from the nearest infected person: id, steps.

    Two people are in contact if they are at most ``radius`` apart. Infected people have 0 steps and stand where
    ``infected`` places them, also if ``people`` doesn't list them. Everybody else stands where ``people`` places
    them. Whoever no chain of contacts reaches is absent. Positions are whole numbers.
    """
    sources = infected.select("id", "x", "y").distinct()
    others = people.select("id", "x", "y").join(sources.select("id"), "id", "left_anti").distinct()
    start = lambda rows, steps: rows.select("x", "y", F.lit(steps).cast("int").alias("steps"))
    positions = start(sources, 0).unionAll(start(others, NOT_REACHED)).groupBy("x", "y").agg(F.min("steps").alias("steps"))
    reached = steps_by_position(positions, radius).where(F.col("steps") < NOT_REACHED)
    # On an infected person's own spot, everybody else is in contact with them.
    near = others.join(reached, ["x", "y"]).select("id", F.greatest("steps", F.lit(1)).alias("steps"))
    return sources.select("id", F.lit(0).alias("steps")).unionAll(near).groupBy("id").agg(F.min("steps").alias("steps"))

"""Total distance from every place to all points of each cluster, without comparing all pairs.

The plane is cut into tiles, and crowded tiles into four smaller ones, level by level. Points in a place's own
tile and in the eight around it are compared one by one. All points further away count too: seen from a
distance, the points of a tile are replaced by weights on a small grid of Chebyshev nodes, which give the same sum
of distances to about nine digits. The further away, the larger the tile that is seen as one, so the work
per place hardly grows with the number of points, and no task holds more than a few tiles.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.session import saved

# Nodes on each side of a tile's grid.
NODES = 10
# Beyond this level, neighbouring tiles differ by less than the precision of a coordinate.
DEEPEST = 40
# Levels whose crowded tiles are found in one pass.
LEVELS_AT_ONCE = 8
# Distances held at once, few enough for a core's cache.
BLOCK = 60_000
Box = tuple[float, float, float]

_NODE = np.cos((np.arange(NODES) + 0.5) * math.pi / NODES)
_BASIS = np.cos(np.outer(np.arange(NODES), np.arccos(_NODE))) * np.where(np.arange(NODES) == 0, 1, 2)[:, None] / NODES


def _shares(x: np.ndarray, y: np.ndarray, level: int, ix: int, iy: int, box: Box) -> np.ndarray:
    """How much each node of a tile's grid counts for each point in the tile. -> points x nodes"""
    left, low, side = box
    along = lambda value, start, i: np.cos(np.outer(np.arccos(np.clip(
        2 * ((value - start) / side * 2.0**level - i) - 1, -1, 1)), np.arange(NODES))) @ _BASIS
    return (along(x, left, ix)[:, :, None] * along(y, low, iy)[:, None, :]).reshape(len(x), -1)


def _nodes(level: np.ndarray, ix: np.ndarray, iy: np.ndarray, box: Box) -> tuple[np.ndarray, np.ndarray]:
    """Coordinates of all nodes of the given tiles, tile by tile."""
    left, low, side = box
    width = (side / 2.0**level)[:, None]
    x = left + width * (ix[:, None] + (np.repeat(_NODE, NODES) + 1) / 2)
    y = low + width * (iy[:, None] + (np.tile(_NODE, NODES) + 1) / 2)
    return x.ravel(), y.ravel()


def _weighted_distances(x, y, other_x, other_y, weights: np.ndarray) -> np.ndarray:
    """Distances from (x, y) to the others, summed with each column of ``weights``, in bounded memory."""
    sums = np.zeros((len(x), weights.shape[1]))
    rows = max(1, BLOCK // max(1, len(other_x)))
    for start in range(0, len(x), rows):
        part = slice(start, start + rows)
        squares = (x[part, None] - other_x) ** 2
        squares += (y[part, None] - other_y) ** 2
        sums[part] = np.sqrt(squares, out=squares) @ weights
    return sums


def _tile_weights(tile: pd.DataFrame, box: Box) -> pd.DataFrame:
    """The points of one tile as weights on the grids of the tile and of all larger tiles around it."""
    depth, ix, iy = (int(tile[c].iloc[0]) for c in ("depth", "sx", "sy"))
    x, y = tile["x"].to_numpy(), tile["y"].to_numpy()
    clusters, which = np.unique(tile["cluster"].to_numpy(), return_inverse=True)
    counts = np.zeros((len(clusters), len(tile)))
    counts[which, np.arange(len(tile))] = tile["n"]
    found = []
    for level in range(2, depth + 1):
        bx, by = ix >> (depth - level), iy >> (depth - level)
        weights = counts @ _shares(x, y, level, bx, by, box)
        found += [(level, bx, by, cluster, row) for cluster, row in zip(clusters, weights)]
    return pd.DataFrame(found, columns=["level", "bx", "by", "cluster", "weights"])


_SUMS = pa.schema([("x", pa.float64()), ("y", pa.float64()), ("cluster", pa.int32()), ("other_cluster", pa.int32()),
                   ("dist_sum", pa.float64()), ("others", pa.int64())])


def _sums_of_tile(places: pa.Table, seen: pa.Table, box: Box) -> pa.Table:
    """Sums for the places of one tile, from the points near it and the weights of tiles further away."""
    if not len(places):
        return _SUMS.empty_table()
    x, y, own = (places[c].to_numpy() for c in ("x", "y", "cluster"))
    clusters, which = np.unique(seen["other_cluster"].to_numpy(), return_inverse=True)
    is_near = pc.is_null(seen["weights"])
    near, far, is_near = seen.filter(is_near), seen.filter(pc.invert(is_near)), is_near.to_numpy()
    counts = np.zeros((len(near), len(clusters)))
    counts[np.arange(len(near)), which[is_near]] = near["n"].to_numpy()
    sums, others = _weighted_distances(x, y, near["other_x"].to_numpy(), near["other_y"].to_numpy(), counts), counts.sum(0)
    if len(far):
        weights = np.zeros((len(far), NODES * NODES, len(clusters)))
        weights[np.arange(len(far)), :, which[~is_near]] = pc.list_flatten(far["weights"]).to_numpy().reshape(len(far), -1)
        weights = weights.reshape(-1, len(clusters))
        level, ix, iy = (places[c][0].as_py() for c in ("level", "tx", "ty"))
        here = _nodes(np.array([level]), np.array([ix]), np.array([iy]), box)
        there = _nodes(*(far[c].to_numpy().astype(float) for c in ("far_level", "bx", "by")), box)
        sums += _shares(x, y, level, ix, iy, box) @ _weighted_distances(*here, *there, weights)
        others = others + weights.sum(0)
    k = len(clusters)
    same = np.tile(clusters, len(x)) == np.repeat(own, k)
    columns = [np.repeat(x, k), np.repeat(y, k), np.repeat(own, k), np.tile(clusters, len(x)), sums.ravel(),
               np.tile(np.rint(others).astype("int64"), len(x)) - same]
    return pa.table([pa.array(column, field.type) for column, field in zip(columns, _SUMS)], schema=_SUMS)


def _around(rows: DataFrame, x: str, y: str, *others: str) -> DataFrame:
    """Each row once for its tile and once for each of the eight around it."""
    steps = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(j).alias("j")) for i in (-1, 0, 1) for j in (-1, 0, 1)])
    return rows.withColumn("_step", F.explode(steps)).select(
        (F.col(x) + F.col("_step.i")).alias("tx"), (F.col(y) + F.col("_step.j")).alias("ty"), *others)


def _halved(value: str, times: Column) -> Column:
    """The number of the tile that holds tile ``value``, ``times`` levels up."""
    return F.call_function("shiftright", F.col(value), times.cast("int"))


def _with_tiles(places: DataFrame, box: Box, near: int) -> DataFrame:
    """Add the tile in which a place is handled (level, tx, ty) and the smallest in which it is seen (depth, sx, sy).

    A tile is crowded if it and the eight around it hold more than ``near`` places. Places leave crowded tiles
    for smaller ones, and are seen in smaller ones as long as a tile next to theirs is crowded.
    """
    left, low, side = box
    tile = lambda value, start, level: F.floor((F.col(value) - start) / side * F.pow(F.lit(2.0), level))
    tiled = places.withColumns({"level": F.lit(0), "depth": F.lit(0)})
    for first in range(0, DEEPEST, LEVELS_AT_ONCE):
        counts = (places.withColumn("at", F.explode(F.sequence(F.lit(first), F.lit(first + LEVELS_AT_ONCE - 1))))
                  .groupBy("at", tile("x", left, F.col("at")).alias("ix"), tile("y", low, F.col("at")).alias("iy"))
                  .agg(F.count(F.lit(1)).alias("n")))
        crowded = _around(counts, "ix", "iy", "at", "n").groupBy("at", "tx", "ty").agg(F.sum("n").alias("n")).where(F.col("n") > near)
        marks = crowded.select("at", F.col("tx").alias("cx"), F.col("ty").alias("cy"))
        itself = (F.col("tx") == F.col("cx")) & (F.col("ty") == F.col("cy"))
        reached = saved(_around(marks, "cx", "cy", "at", "cx", "cy").groupBy("at", F.col("tx").alias("ix"), F.col("ty").alias("iy"))
                        .agg(F.max(itself.cast("int")).alias("crowded")), "crowded-tiles")
        last = reached.agg(F.max("at")).first()[0]
        for level in range(first, first if last is None else last + 1):
            tiled = (tiled.withColumns({"ix": tile("x", left, F.lit(level)), "iy": tile("y", low, F.lit(level))})
                     .join(reached.where(F.col("at") == level).drop("at"), ["ix", "iy"], "left")
                     .withColumns({"level": F.col("level") + F.coalesce("crowded", F.lit(0)),
                                   "depth": F.col("depth") + F.col("crowded").isNotNull().cast("int")}).drop("ix", "iy", "crowded"))
        if last != first + LEVELS_AT_ONCE - 1:
            break
    return tiled.withColumns({"tx": tile("x", left, F.col("level")), "ty": tile("y", low, F.col("level")),
                              "sx": tile("x", left, F.col("depth")), "sy": tile("y", low, F.col("depth"))})


def distance_sums_by_place(places: DataFrame, near: int) -> DataFrame:
    """For each place (x, y, cluster, n points there) and each cluster: total distance to that cluster's other points.

    Coordinates must be finite. About ``near`` places at most are compared with a place one by one.
    -> x, y, cluster, other_cluster, dist_sum, others
    """
    left, right, low, high = places.agg(F.min("x"), F.max("x"), F.min("y"), F.max("y")).first()
    if left is None:
        left = right = low = high = 0.0
    box = (left, low, max(right - left, high - low) * (1 + 1e-9) or 1.0)
    tiled = saved(_with_tiles(places, box, near), "tiled-places")
    handled = tiled.select("level", "tx", "ty").distinct()
    # A fixed number of tasks: tiles are small as data but long in computing, so they must not be merged by size.
    spark = places.sparkSession
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 4 * spark.sparkContext.defaultParallelism)

    # Points near a tile: found tile by tile, so that only the points that are needed are copied.
    sources = tiled.select("depth", "sx", "sy").distinct().withColumn("level", F.explode(F.sequence(F.lit(0), "depth")))
    sources = sources.withColumns({"ix": _halved("sx", F.col("depth") - F.col("level")), "iy": _halved("sy", F.col("depth") - F.col("level"))})
    pairs = _around(sources, "ix", "iy", "level", "depth", "sx", "sy").join(handled, ["level", "tx", "ty"])
    near_points = tiled.select("depth", "sx", "sy", "x", "y", "cluster", "n").join(pairs, ["depth", "sx", "sy"]).drop("depth", "sx", "sy")

    # Tiles further away: at each level, those next to the larger tile around a place, but not next to its own.
    weights = (tiled.where("depth >= 2").select("depth", "sx", "sy", "x", "y", "cluster", "n")
               .repartition(tasks, "depth", "sx", "sy").groupBy("depth", "sx", "sy")
               .applyInPandas(lambda tile: _tile_weights(tile, box), "level int, bx long, by long, cluster int, weights array<double>")
               .groupBy(F.col("level").alias("far_level"), "bx", "by", "cluster")
               .agg(F.array(*[F.sum(F.col("weights")[i]) for i in range(NODES * NODES)]).alias("weights")))
    steps = F.sequence(F.lit(-2), F.lit(3))
    up = F.col("level") - F.col("far_level")
    far_tiles = (handled.where("level >= 2").withColumn("far_level", F.explode(F.sequence(F.lit(2), "level")))
                 .withColumns({"ix": _halved("tx", up), "iy": _halved("ty", up)})
                 .withColumn("bx", F.explode(F.transform(steps, lambda i: i + F.col("ix") - F.pmod("ix", F.lit(2)))))
                 .withColumn("by", F.explode(F.transform(steps, lambda i: i + F.col("iy") - F.pmod("iy", F.lit(2)))))
                 .where((F.abs(F.col("bx") - F.col("ix")) > 1) | (F.abs(F.col("by") - F.col("iy")) > 1)).drop("ix", "iy"))
    seen = near_points.unionByName(far_tiles.join(weights, ["far_level", "bx", "by"]), allowMissingColumns=True)
    # Own names for one side: both come from the same places, and shared columns would be pruned.
    seen = seen.withColumnsRenamed({"level": "to_level", "tx": "to_tx", "ty": "to_ty", "x": "other_x", "y": "other_y", "cluster": "other_cluster"})
    return (tiled.select("level", "tx", "ty", "x", "y", "cluster").repartition(tasks, "level", "tx", "ty").groupBy("level", "tx", "ty")
            .cogroup(seen.repartition(tasks, "to_level", "to_tx", "to_ty").groupBy("to_level", "to_tx", "to_ty"))
            .applyInArrow(lambda a, b: _sums_of_tile(a, b, box),
                          "x double, y double, cluster int, other_cluster int, dist_sum double, others long"))

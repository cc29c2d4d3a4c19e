"""2-D k-means (Lloyd rounds with stable cluster numbers) and silhouette scores.

Only the k centroids travel to the driver: each round is one aggregation over the points,
combined per partition (k partial sums per task) before a k-row shuffle. Assignment is one
expression over a literal array of centroids, so it stays inside generated code.

The silhouette needs each point's total distance to every cluster. ``distance_sums`` finds it for all
points without comparing all pairs. For a sample of points, both sides are hashed into tiles; each (subject
tile, other tile) pair is one cogroup handled by numpy inside a task, emitting only per-point, per-cluster
distance sums. No task sees more than two tiles, and no pair of points is written out as a row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kestrel.functions import hash_rank_text, md5_prefix_number, squared_distance, valid_xy
from kestrel.operators.distance_sums import distance_sums_by_place
from kestrel.session import checkpoint_root

Centroids = list[tuple[int, float, float]]
# Points in a tile of the silhouette; a task holds two tiles.
LARGEST_TILE = 50_000
# Places in a tile when every point is scored; a place is compared one by one with those of nine tiles.
TILE_PLACES = 2_000


# ---------------------------------------------------------------------------------------------
# Points
# ---------------------------------------------------------------------------------------------

def valid_points(points: DataFrame) -> DataFrame:
    """Rows fit for clustering: both coordinates present and not NaN (repeats kept)."""
    return points.where(valid_xy(F.col("x"), F.col("y")))


def split_points(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows, quarantined rows with ``reason`` 'missing' or 'not a number')."""
    reason = (F.when(F.col("x").isNull() | F.col("y").isNull(), F.lit("missing"))
              .when(F.isnan("x") | F.isnan("y"), F.lit("not a number")))
    marked = points.withColumn("reason", reason)
    return (marked.where(F.col("reason").isNull()).drop("reason"),
            marked.where(F.col("reason").isNotNull()))


POINTS_VALIDATION_SQL = """
SELECT point_id, x, y,
       CASE WHEN x IS NULL OR y IS NULL THEN 'missing' ELSE 'not a number' END AS reason
FROM points WHERE x IS NULL OR y IS NULL OR isnan(x) OR isnan(y)
"""


def distinct_valid_points(points: DataFrame) -> DataFrame:
    """One row per point id among valid rows (repeated deliveries are identical copies)."""
    return valid_points(points).select("point_id", "x", "y").dropDuplicates(["point_id"])


# ---------------------------------------------------------------------------------------------
# Seeding and assignment
# ---------------------------------------------------------------------------------------------

def seed_centroids(points: DataFrame, k: int, seed: int = 0, key: str = "point_id") -> DataFrame:
    """k distinct valid points, ordered by the MD5 of '<seed>:<key>'; numbered 0..k-1.

    Only points whose digest is below a limit are looked at, so copies are dropped among a few rows and not in
    the whole table. The limit lets a few more than k rows pass, and is raised if their copies leave fewer.
    -> cluster, key, x, y
    """
    checkpoint_root(points.sparkSession)
    ranked = valid_points(points).select(key, "x", "y", hash_rank_text(seed, F.col(key)).alias("_rank"))
    share = (4 * k + 60) / max(1, ranked.count())
    while True:
        below = ranked if share >= 1 else ranked.where(F.col("_rank") < f"{int(share * 16**12):012x}")
        first = below.dropDuplicates([key]).orderBy("_rank").limit(k).checkpoint()
        if share >= 1 or first.count() == k:
            break
        share *= 8
    numbered = first.withColumn("cluster", (F.row_number().over(Window.orderBy("_rank")) - 1).cast("int"))
    return numbered.select("cluster", key, "x", "y")


KMEANS_SEED_CENTROIDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY h) - 1 AS INTEGER) AS cluster, point_id, x, y FROM (
  SELECT point_id, x, y, md5('0:' || CAST(point_id AS VARCHAR)) AS h FROM (
    SELECT DISTINCT point_id, x, y FROM points
    WHERE x IS NOT NULL AND y IS NOT NULL AND NOT isnan(x) AND NOT isnan(y))
  ORDER BY h LIMIT 5)
"""


def collect_centroids(centroids: DataFrame) -> Centroids:
    """The k centroid rows as a sorted list (k is small; this is the only data on the driver)."""
    return sorted((int(r["cluster"]), float(r["x"]), float(r["y"])) for r in centroids.collect())


def _centroid_array(centroids: Centroids):
    """The centroids as one literal array of (cx, cy, c) structs, folded to a constant by the
    optimizer, so the expression size does not grow with k."""
    return F.array(*[F.struct(F.lit(float(cx)).alias("cx"), F.lit(float(cy)).alias("cy"),
                              F.lit(int(c)).alias("c")) for c, cx, cy in centroids]).cast("array<struct<cx:double,cy:double,c:int>>")


def nearest_cluster(x, y, centroids: Centroids):
    """Column: number of the nearest centroid, lowest number on ties.

    ``array_min`` over (squared distance, number) structs of the centroid array picks the
    nearest, so there is no join and no shuffle.
    """
    scored = F.transform(_centroid_array(centroids), lambda e: F.struct(
        squared_distance(x, y, e["cx"], e["cy"]).alias("d"), e["c"].alias("c")))
    return F.array_min(scored)["c"].cast("int")


def nearest_squared_distance(x, y, centroids: Centroids):
    """Column: squared distance to the nearest centroid."""
    return F.array_min(F.transform(_centroid_array(centroids),
                                   lambda e: squared_distance(x, y, e["cx"], e["cy"])))


def assign_nearest(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Every valid row with its nearest centroid. -> point_id, x, y, cluster"""
    return (valid_points(points).select("point_id", "x", "y")
            .withColumn("cluster", nearest_cluster(F.col("x"), F.col("y"), centroids)))


# ---------------------------------------------------------------------------------------------
# Rounds
# ---------------------------------------------------------------------------------------------

def kmeans_steps(valid: DataFrame, runs: list[Centroids]) -> list[list[tuple[int, float, float, int]]]:
    """One Lloyd round for each of several runs, in one scan: assign, then move each centroid to the mean of its rows.

    A centroid with no rows keeps its place with size 0. -> for each run [(cluster, x, y, size)]
    """
    nearest = F.array(*[F.struct(F.lit(i).alias("run"), nearest_cluster(F.col("x"), F.col("y"), centroids).alias("cluster"))
                        for i, centroids in enumerate(runs)])
    assigned = valid.select("x", "y", F.explode(nearest).alias("near"))
    rows = assigned.groupBy("near.run", "near.cluster").agg(F.sum("x").alias("sx"), F.sum("y").alias("sy"), F.count(F.lit(1)).alias("n"))
    sums = {(r["run"], r["cluster"]): (float(r["sx"]), float(r["sy"]), int(r["n"])) for r in rows.collect()}
    moved = lambda i, c, x, y: (c, sums[i, c][0] / sums[i, c][2], sums[i, c][1] / sums[i, c][2], sums[i, c][2]) if (i, c) in sums else (c, x, y, 0)
    return [[moved(i, *row) for row in centroids] for i, centroids in enumerate(runs)]


def kmeans_step(valid: DataFrame, centroids: Centroids) -> list[tuple[int, float, float, int]]:
    """One Lloyd round. -> [(cluster, x, y, size)]"""
    return kmeans_steps(valid, [centroids])[0]


@dataclass
class KMeansRun:
    """Every round's centroids (round 0 = seeds) and how the run ended."""
    rounds: list[list[tuple[int, float, float, int]]]
    converged: bool

    @property
    def final(self) -> list[tuple[int, float, float, int]]:
        return self.rounds[-1]

    @property
    def rounds_used(self) -> int:
        return len(self.rounds) - 1

    def centroids(self, r: int | None = None) -> Centroids:
        rows = self.rounds[-1 if r is None else r]
        return [(c, x, y) for c, x, y, _ in rows]


def initial_centroids(points: DataFrame, k: int, seed: int = 0, init: Centroids | None = None) -> Centroids:
    return list(init) if init is not None else collect_centroids(seed_centroids(points, k, seed))


def moved_within(old: Centroids, new: Centroids, threshold: float) -> bool:
    """True when no centroid moved more than ``threshold`` on either axis."""
    return all(abs(nx - ox) <= threshold and abs(ny - oy) <= threshold
               for (_, ox, oy), (_, nx, ny) in zip(old, new))


def kmeans(points: DataFrame, k: int, max_rounds: int, threshold: float | None = None, seed: int = 0,
           init: Centroids | None = None, start: KMeansRun | None = None, on_round=None) -> KMeansRun:
    """Lloyd rounds until ``max_rounds`` or, with a threshold, the first converging round.

    The valid points are cached for the loop and released afterwards; if an executor is lost the
    cache is rebuilt from the scan. ``start`` continues an earlier run; ``on_round(r, rows)`` is
    called after each round (for example to save it).
    """
    valid = valid_points(points).select("x", "y").persist()
    try:
        run = start or KMeansRun([[(c, x, y, 0) for c, x, y in initial_centroids(points, k, seed, init)]], False)
        while run.rounds_used < max_rounds and not run.converged:
            current = run.centroids()
            new_rows = kmeans_step(valid, current)
            run.rounds.append(new_rows)
            if on_round is not None:
                on_round(run.rounds_used, new_rows)
            if threshold is not None and moved_within(current, [(c, x, y) for c, x, y, _ in new_rows], threshold):
                run.converged = True
        return run
    finally:
        valid.unpersist()


def kmeans_together(points: DataFrame, inits: list[Centroids], max_rounds: int, threshold: float) -> tuple[list[KMeansRun], list[float]]:
    """Converging runs from each of ``inits``, and the cost of each run's final centroids.

    A round advances every run that has not ended yet, so the points are read as often as the longest run has
    rounds, however many runs there are.
    """
    valid = valid_points(points).select("x", "y").persist()
    try:
        runs = [KMeansRun([[(c, x, y, 0) for c, x, y in init]], False) for init in inits]
        while going := [run for run in runs if run.rounds_used < max_rounds and not run.converged]:
            before = [run.centroids() for run in going]
            for run, old, rows in zip(going, before, kmeans_steps(valid, before)):
                run.rounds.append(rows)
                run.converged = moved_within(old, run.centroids(), threshold)
        sums = [F.sum(nearest_squared_distance(F.col("x"), F.col("y"), run.centroids())) for run in runs]
        return runs, [value or 0.0 for value in valid.agg(*sums).first()]
    finally:
        valid.unpersist()


def rounds_frame(spark: SparkSession, run: KMeansRun, first_round: int = 1) -> DataFrame:
    """(round, cluster, x, y, size) for the rounds of a run, as a small DataFrame."""
    rows = [(r, c, x, y, n) for r in range(first_round, len(run.rounds)) for c, x, y, n in run.rounds[r]]
    return spark.createDataFrame(rows, "round INT, cluster INT, x DOUBLE, y DOUBLE, size BIGINT")


def centroids_frame(spark: SparkSession, rows: list[tuple[int, float, float, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "cluster INT, x DOUBLE, y DOUBLE, size BIGINT")


def costs_by_round(points: DataFrame, run: KMeansRun, first_round: int = 1) -> DataFrame:
    """Within-cluster sum of squared distances for every round, all rounds in one scan.

    -> round, cost
    """
    valid = valid_points(points)
    sums = [F.sum(nearest_squared_distance(F.col("x"), F.col("y"), run.centroids(r))).alias(f"r{r}")
            for r in range(first_round, len(run.rounds))]
    row = valid.agg(*sums).collect()[0]
    spark = points.sparkSession
    data = [(r, float(row[f"r{r}"]) if row[f"r{r}"] is not None else 0.0) for r in range(first_round, len(run.rounds))]
    return spark.createDataFrame(data, "round INT, cost DOUBLE")


def cost(points: DataFrame, centroids: Centroids) -> float:
    value = valid_points(points).agg(F.sum(nearest_squared_distance(F.col("x"), F.col("y"), centroids))).collect()[0][0]
    return float(value) if value is not None else 0.0


def label_points(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Every valid row labelled 'C<cluster>' by its nearest final centroid. -> point_id, x, y, label"""
    return (assign_nearest(points, centroids)
            .select("point_id", "x", "y", F.concat(F.lit("C"), F.col("cluster").cast("string")).alias("label")))


# ---------------------------------------------------------------------------------------------
# Silhouette
# ---------------------------------------------------------------------------------------------

_SUMS_SCHEMA = "point_id LONG, cluster INT, other_cluster INT, dist_sum DOUBLE, others LONG"


def _tile_sums(subjects: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """Per subject point and per cluster of the other tile: sum of distances and count of points,
    leaving the subject itself out. Works in chunks so memory stays bounded."""
    if subjects.empty or others.empty:
        return pd.DataFrame({"point_id": pd.Series(dtype="int64"), "cluster": pd.Series(dtype="int32"),
                             "other_cluster": pd.Series(dtype="int32"), "dist_sum": pd.Series(dtype="float64"),
                             "others": pd.Series(dtype="int64")})
    ox = others["other_x"].to_numpy(float)
    oy = others["other_y"].to_numpy(float)
    oid = others["other_id"].to_numpy(np.int64)
    labels, inverse = np.unique(others["other_cluster"].to_numpy(np.int64), return_inverse=True)
    onehot = np.zeros((len(others), len(labels)))
    onehot[np.arange(len(others)), inverse] = 1.0
    parts = []
    chunk = max(1, 4_000_000 // max(1, len(others)))
    for start in range(0, len(subjects), chunk):
        sub = subjects.iloc[start:start + chunk]
        sx = sub["x"].to_numpy(float)[:, None]
        sy = sub["y"].to_numpy(float)[:, None]
        not_self = sub["point_id"].to_numpy(np.int64)[:, None] != oid[None, :]
        dist = np.sqrt((sx - ox[None, :]) ** 2 + (sy - oy[None, :]) ** 2) * not_self
        sums = dist @ onehot
        counts = not_self.astype(float) @ onehot
        m = len(sub)
        parts.append(pd.DataFrame({
            "point_id": np.repeat(sub["point_id"].to_numpy(np.int64), len(labels)),
            "cluster": np.repeat(sub["cluster"].to_numpy(np.int64), len(labels)).astype("int32"),
            "other_cluster": np.tile(labels, m).astype("int32"),
            "dist_sum": sums.reshape(-1),
            "others": counts.reshape(-1).round().astype("int64"),
        }))
    return pd.concat(parts, ignore_index=True)


def cluster_distance_sums(subjects: DataFrame, others: DataFrame, tile_rows: int | None = None) -> DataFrame:
    """For each subject point and each cluster: total distance to that cluster's other points.

    Inputs have point_id, x, y, cluster. Subjects are cut into tiles of about ``tile_rows``
    points, others likewise; each (subject tile, other tile) pair is one cogroup, so a task holds
    two tiles and the work spreads over (tiles)^2 tasks. Every point is copied once for each tile of the other
    side, so by default tiles are as large as they can be while all cores have work.
    -> point_id, cluster, other_cluster, dist_sum, others
    """
    sizes = subjects.count(), others.count()
    if tile_rows is None:
        each_side = math.isqrt(2 * subjects.sparkSession.sparkContext.defaultParallelism) + 1
        tile_rows = min(LARGEST_TILE, max(1000, max(sizes) // each_side + 1))
    n_sub, n_oth = (max(1, math.ceil(size / tile_rows)) for size in sizes)
    sub_tiles = (subjects.withColumn("_t", F.pmod(F.xxhash64("point_id"), F.lit(n_sub)))
                 .withColumn("pair", F.explode(F.sequence(F.col("_t") * n_oth, F.col("_t") * n_oth + (n_oth - 1))))
                 .select("pair", "point_id", "x", "y", "cluster"))
    # The other side gets its own column names: both sides often come from one DataFrame, and
    # shared column identities would let the optimizer prune one side of the cogroup.
    oth_tiles = (others.withColumn("_t", F.pmod(F.xxhash64("point_id"), F.lit(n_oth)))
                 .withColumn("pair", F.explode(F.transform(F.sequence(F.lit(0), F.lit(n_sub - 1)).cast("array<long>"),
                                                           lambda i: i * n_oth + F.col("_t"))))
                 .select("pair", F.col("point_id").alias("other_id"), F.col("x").alias("other_x"),
                         F.col("y").alias("other_y"), F.col("cluster").alias("other_cluster")))
    partial = (sub_tiles.groupBy("pair").cogroup(oth_tiles.groupBy("pair"))
               .applyInPandas(lambda a, b: _tile_sums(a, b), _SUMS_SCHEMA))
    return (partial.groupBy("point_id", "cluster", "other_cluster")
            .agg(F.sum("dist_sum").alias("dist_sum"), F.sum("others").cast("long").alias("others")))


def silhouette_from_sums(sums: DataFrame, *key: str) -> DataFrame:
    """a, b and score per ``key`` (default: point_id) from per-cluster distance sums (Rousseeuw, plain Euclidean).

    a = mean distance to the rest of the own cluster (0 if alone); b = lowest mean distance to
    another non-empty cluster (NULL if there is none); score = (b - a) / max(a, b), 0 for a
    point alone in its cluster or when a = b = 0. -> key, cluster, a, b, score
    """
    key = key or ("point_id",)
    mean = F.col("dist_sum") / F.col("others")
    per_point = sums.groupBy(*key, "cluster").agg(
        F.sum(F.when(F.col("other_cluster") == F.col("cluster"), F.col("others"))).alias("own_n"),
        F.max(F.when((F.col("other_cluster") == F.col("cluster")) & (F.col("others") > 0), mean)).alias("a_raw"),
        F.min(F.when((F.col("other_cluster") != F.col("cluster")) & (F.col("others") > 0), mean)).alias("b"))
    a = F.coalesce(F.col("a_raw"), F.lit(0.0))
    score = (F.when(F.col("b").isNull(), F.lit(None).cast("double"))
             .when(F.coalesce(F.col("own_n"), F.lit(0)) == 0, F.lit(0.0))
             .when((a == 0) & (F.col("b") == 0), F.lit(0.0))
             .otherwise((F.col("b") - a) / F.greatest(a, F.col("b"))))
    return per_point.select(*key, "cluster", a.alias("a"), "b", score.alias("score"))


def silhouette(assigned: DataFrame, tile_rows: int | None = None) -> DataFrame:
    """Silhouette of every distinct point. Input: point_id, x, y, cluster.

    Points of one cluster in the same place share their score, so it is computed once for each place.
    -> point_id, cluster, a, b, score
    """
    checkpoint_root(assigned.sparkSession)
    pts = assigned.select("point_id", "x", "y", "cluster").dropDuplicates(["point_id"]).checkpoint()
    if not pts.where((F.abs("x") == float("inf")) | (F.abs("y") == float("inf"))).isEmpty():
        return silhouette_from_sums(cluster_distance_sums(pts, pts, tile_rows))
    places = pts.groupBy("x", "y", "cluster").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    scores = silhouette_from_sums(distance_sums_by_place(places, 9 * (tile_rows or TILE_PLACES)), "x", "y")
    return pts.join(scores, ["x", "y", "cluster"]).select("point_id", "cluster", "a", "b", "score")


def silhouette_by_cluster(scores: DataFrame) -> DataFrame:
    """Mean, lowest and highest silhouette per cluster from per-point scores, to see which
    clusters fit well. Points with a NULL score (only one cluster) are left out of the mean.
    -> cluster, points, mean_silhouette, min_silhouette, max_silhouette
    """
    return scores.groupBy("cluster").agg(F.count(F.lit(1)).alias("points"),
                                         F.avg("score").alias("mean_silhouette"),
                                         F.min("score").alias("min_silhouette"),
                                         F.max("score").alias("max_silhouette"))


def silhouette_estimate(assigned: DataFrame, sample_size: int = 4000, seed: int = 0,
                        tile_rows: int | None = None) -> DataFrame:
    """Mean silhouette estimated from a repeatable hash sample of about ``sample_size`` points,
    each scored exactly against all points. -> points, mean_silhouette

    A point is sampled when the first 8 hex digits of the MD5 of '<seed>:<point_id>' fall below
    sample_size / points of the 32-bit range: a filter inside each task, so no task gathers the
    sample (an ordered limit would merge sample_size rows from every partition in one task). The
    sample size is binomial around ``sample_size``; with sample_size >= points every point is
    scored and the estimate is exact.
    """
    checkpoint_root(assigned.sparkSession)
    pts = assigned.select("point_id", "x", "y", "cluster").dropDuplicates(["point_id"]).checkpoint()
    points = pts.count()
    fraction = min(1.0, sample_size / max(points, 1))
    threshold = int(math.ceil(fraction * (1 << 32)))
    sample = pts.where(md5_prefix_number(seed, F.col("point_id")) < F.lit(threshold))
    scores = silhouette_from_sums(cluster_distance_sums(sample, pts, tile_rows))
    return scores.agg(F.avg("score").alias("mean_silhouette")).select(
        F.lit(points).cast("long").alias("points"), "mean_silhouette")

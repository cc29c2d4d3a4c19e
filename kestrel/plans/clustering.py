"""K-means and silhouette jobs over a folder of tables, including a resumable k-means run."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import clustering as km
from kestrel.sources.schemas import POINTS
from kestrel.sources.tables import load_table
from kestrel.session import scratch_path


def _points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "points")


def load_points(spark: SparkSession, path: str) -> DataFrame:
    """Points from a Parquet path, or from text lines 'point_id,x,y'."""
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(POINTS).parquet(path)
    return spark.read.schema(POINTS).option("header", False).csv(path)


def kmeans_seed_centroids(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    return km.seed_centroids(_points(spark, tables_dir), k, seed)


def kmeans_assign_nearest(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    points = _points(spark, tables_dir)
    return km.assign_nearest(points, km.initial_centroids(points, k, seed))


def kmeans_one_round(spark: SparkSession, tables_dir: str, k: int = 5, seed: int = 0) -> DataFrame:
    points = _points(spark, tables_dir)
    run = km.kmeans(points, k, max_rounds=1, seed=seed)
    return km.centroids_frame(spark, run.final)


def kmeans_fixed_rounds(spark: SparkSession, tables_dir: str, k: int = 5, rounds: int = 10, seed: int = 0) -> DataFrame:
    run = km.kmeans(_points(spark, tables_dir), k, max_rounds=rounds, seed=seed)
    return km.rounds_frame(spark, run)


def converged_frame(spark: SparkSession, run: km.KMeansRun) -> DataFrame:
    rows = [(c, x, y, n, run.rounds_used, run.converged) for c, x, y, n in run.final]
    return spark.createDataFrame(rows, "cluster INT, x DOUBLE, y DOUBLE, size BIGINT, rounds INT, converged BOOLEAN")


def kmeans_until_converged(spark: SparkSession, tables_dir: str, k: int = 5, max_rounds: int = 20,
                           threshold: float = 50, seed: int = 0) -> DataFrame:
    run = km.kmeans(_points(spark, tables_dir), k, max_rounds=max_rounds, threshold=threshold, seed=seed)
    return converged_frame(spark, run)


def final_assignment(points: DataFrame, k: int = 5, max_rounds: int = 20, threshold: float = 50,
                     seed: int = 0) -> DataFrame:
    """Valid rows assigned to the converged centroids. -> point_id, x, y, cluster"""
    run = km.kmeans(points, k, max_rounds=max_rounds, threshold=threshold, seed=seed)
    return km.assign_nearest(points, run.centroids())


def kmeans_labelled_points(spark: SparkSession, tables_dir: str, k: int = 5, max_rounds: int = 20,
                           threshold: float = 50, seed: int = 0) -> DataFrame:
    points = _points(spark, tables_dir)
    run = km.kmeans(points, k, max_rounds=max_rounds, threshold=threshold, seed=seed)
    return km.label_points(points, run.centroids())


def kmeans_cost_by_round(spark: SparkSession, tables_dir: str, k: int = 5, rounds: int = 10, seed: int = 0) -> DataFrame:
    points = _points(spark, tables_dir)
    run = km.kmeans(points, k, max_rounds=rounds, seed=seed)
    return km.costs_by_round(points, run)


def kmeans_k_sweep(spark: SparkSession, tables_dir: str, ks: range = range(2, 9), max_rounds: int = 20,
                   threshold: float = 50, seed: int = 0) -> DataFrame:
    """Converging k-means for each k, all advancing in the same scans; seeds for k are the first k of the seed order."""
    points = _points(spark, tables_dir)
    order = km.collect_centroids(km.seed_centroids(points, max(ks), seed))
    runs, costs = km.kmeans_together(points, [order[:k] for k in ks], max_rounds, threshold)
    rows = [(k, run.rounds_used, run.converged, cost) for k, run, cost in zip(ks, runs, costs)]
    return spark.createDataFrame(rows, "k INT, rounds INT, converged BOOLEAN, cost DOUBLE")


def points_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, quarantined = km.split_points(_points(spark, tables_dir))
    return quarantined


def write_validated_points(points: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write valid rows to a clean table and quarantined rows with their reason; return the latter."""
    valid, quarantined = km.split_points(points)
    valid.write.mode("errorifexists").parquet(clean_path)
    quarantined.write.mode("errorifexists").parquet(quarantine_path)
    return points.sparkSession.read.parquet(quarantine_path)


def silhouette_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return km.silhouette(final_assignment(_points(spark, tables_dir)))


def silhouette_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cluster silhouette summary of the final k-means clustering of the points table."""
    return km.silhouette_by_cluster(silhouette_scores(spark, tables_dir))


def silhouette_sampled_estimate(spark: SparkSession, tables_dir: str, sample_size: int = 4000) -> DataFrame:
    return km.silhouette_estimate(final_assignment(_points(spark, tables_dir)), sample_size)


# ---------------------------------------------------------------------------------------------
# Resumable fixed-round k-means
# ---------------------------------------------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm


def saved_rounds(spark: SparkSession, state_dir: str, last: int) -> list[int]:
    """Rounds whose centroids were saved completely (Spark's _SUCCESS marker is present)."""
    fs, jvm = _fs(spark, state_dir)
    return [r for r in range(0, last + 1)
            if fs.exists(jvm.org.apache.hadoop.fs.Path(os.path.join(state_dir, f"round={r}", "_SUCCESS")))]


def kmeans_durable(spark: SparkSession, points: DataFrame, state_dir: str, k: int = 5, rounds: int = 10,
                   seed: int = 0, max_new_rounds: int | None = None) -> tuple[DataFrame, list[int]]:
    """Fixed-round k-means that saves each round's centroids before starting the next.

    On start it looks for the last completely saved round in ``state_dir`` and continues from
    it, so a stopped job never repeats a saved round. ``max_new_rounds`` bounds the rounds run
    in this call (a time-boxed run). Runs with another k or seed have their own folder in ``state_dir``.
    Returns (all saved rounds 1..rounds read back, the rounds run by this call).
    """
    state_dir = os.path.join(state_dir, f"k{k}-seed{seed}")
    done = saved_rounds(spark, state_dir, rounds)
    ran: list[int] = []

    def save(r: int, rows) -> None:
        frame = km.centroids_frame(spark, rows).coalesce(1)
        frame.write.mode("overwrite").parquet(os.path.join(state_dir, f"round={r}"))

    if done:
        last = max(done)
        saved = spark.read.parquet(os.path.join(state_dir, f"round={last}")).collect()
        start_rows = sorted((int(r["cluster"]), float(r["x"]), float(r["y"]), int(r["size"])) for r in saved)
        run = km.KMeansRun([[]] * last + [start_rows], False)
    else:
        seeds = km.initial_centroids(points, k, seed)
        start_rows = [(c, x, y, 0) for c, x, y in seeds]
        save(0, start_rows)
        run = km.KMeansRun([start_rows], False)
    target = rounds if max_new_rounds is None else min(rounds, run.rounds_used + max_new_rounds)

    def on_round(r: int, rows) -> None:
        save(r, rows)
        ran.append(r)

    km.kmeans(points, k, max_rounds=target, start=run, on_round=on_round)
    result = (spark.read.parquet(state_dir).where(F.col("round").between(1, rounds))
              .select(F.col("round").cast("int"), F.col("cluster").cast("int"), "x", "y", F.col("size").cast("long")))
    return result, ran


def kmeans_resume_from_round(spark: SparkSession, tables_dir: str, k: int = 5, rounds: int = 10, seed: int = 0,
                             stop_after: int = 5) -> DataFrame:
    """A run stopped after ``stop_after`` saved rounds, then restarted to finish the job."""
    state_dir = scratch_path(spark, "kmeans-rounds")
    points = _points(spark, tables_dir)
    kmeans_durable(spark, points, state_dir, k, rounds, seed, max_new_rounds=stop_after)
    result, ran = kmeans_durable(spark, points, state_dir, k, rounds, seed)
    if ran != list(range(stop_after + 1, rounds + 1)):
        raise RuntimeError(f"restart ran rounds {ran}, expected {stop_after + 1}..{rounds}")
    return result


def kmeans_resume_at_stop_round(spark: SparkSession, tables_dir: str, stop_round: int = 3, k: int = 5, rounds: int = 10,
                                seed: int = 0) -> DataFrame:
    """Fixed-round k-means that a first run leaves after ``stop_round`` and a second one finishes.

    Apart from ``run``, the rows are those of an uninterrupted run. -> round, cluster, x, y, size, run
    """
    state_dir = scratch_path(spark, "kmeans-rounds")
    points = _points(spark, tables_dir)
    _, first = kmeans_durable(spark, points, state_dir, k, rounds, seed, max_new_rounds=stop_round)
    result, second = kmeans_durable(spark, points, state_dir, k, rounds, seed)
    return result.withColumn("run", F.when(F.col("round").isin(first), 1).when(F.col("round").isin(second), 2))


# ---------------------------------------------------------------------------------------------
# Jobs with paths as arguments
# ---------------------------------------------------------------------------------------------

def write_centroid_lines(spark: SparkSession, rows, output_path: str) -> None:
    """Centroids as text lines 'cluster,x,y,size' in one small file."""
    frame = km.centroids_frame(spark, rows)
    line = F.concat_ws(",", "cluster", "x", "y", "size").alias("value")
    frame.select(line).coalesce(1).write.mode("overwrite").text(output_path)


def kmeans_one_round_job(spark: SparkSession, input_path: str, output_path: str, k: int, seed: int = 0) -> DataFrame:
    run = km.kmeans(load_points(spark, input_path), k, max_rounds=1, seed=seed)
    write_centroid_lines(spark, run.final, output_path)
    return km.centroids_frame(spark, run.final)


def kmeans_fixed_rounds_job(spark: SparkSession, input_path: str, output_path: str, k: int, rounds: int,
                            seed: int = 0) -> DataFrame:
    """Each round's centroids go to their own folder ``<output>/round-<r>``."""
    run = km.kmeans(load_points(spark, input_path), k, max_rounds=rounds, seed=seed,
                    on_round=lambda r, rows: write_centroid_lines(spark, rows, os.path.join(output_path, f"round-{r}")))
    return km.rounds_frame(spark, run)


def kmeans_until_converged_job(spark: SparkSession, input_path: str, output_path: str, k: int, max_rounds: int,
                               threshold: float, seed: int = 0) -> DataFrame:
    run = km.kmeans(load_points(spark, input_path), k, max_rounds=max_rounds, threshold=threshold, seed=seed)
    write_centroid_lines(spark, run.final, output_path)
    print(f"rounds used: {run.rounds_used}, converged: {run.converged}")
    return converged_frame(spark, run)


def kmeans_label_job(spark: SparkSession, input_path: str, output_path: str, k: int, max_rounds: int,
                     threshold: float, seed: int = 0) -> DataFrame:
    """Cluster to convergence, then write 'label,x,y' lines for every valid row."""
    points = load_points(spark, input_path)
    run = km.kmeans(points, k, max_rounds=max_rounds, threshold=threshold, seed=seed)
    labelled = km.label_points(points, run.centroids())
    labelled.select(F.concat_ws(",", "label", "x", "y").alias("value")).write.mode("overwrite").text(output_path)
    return labelled


# A finite number in decimal or scientific notation.
NUMBER = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"


def read_plain_points(spark: SparkSession, input_path: str) -> tuple[DataFrame, DataFrame]:
    """Text lines 'x,y' without ids: (line, x, y) of those with two finite numbers, and the other lines as text."""
    lines = spark.read.text(input_path).withColumnRenamed("value", "line")
    field = lambda i: F.try_element_at(F.split("line", ","), F.lit(i)).try_cast("double")
    parsed = lines.select("line", F.col("line").rlike(f"^{NUMBER},{NUMBER}$").alias("pair"), field(1).alias("x"), field(2).alias("y"))
    usable = F.col("pair") & (F.abs("x") < float("inf")) & (F.abs("y") < float("inf"))
    return parsed.where(usable).drop("pair"), parsed.where(~usable).select("line")


def kmeans_plain_lines_job(spark: SparkSession, input_path: str, output_path: str, k: int = 5, max_rounds: int = 20,
                           threshold: float = 50, seed: int = 0) -> DataFrame:
    """Cluster a text file of 'x,y' lines, and write every line back with its label as 'label,x,y'.

    Points have no ids, so equal lines are one candidate for the starting centroids, but each of them counts in
    the rounds and is written. Lines without two finite numbers go to ``<output>/unusable``, each round's
    centroids to ``<output>/round-<r>`` and the labelled lines to ``<output>/labelled``. -> label, x, y
    """
    points, unusable = read_plain_points(spark, input_path)
    unusable.write.text(os.path.join(output_path, "unusable"))
    run = km.kmeans(points, k, max_rounds=max_rounds, threshold=threshold,
                    init=km.collect_centroids(km.seed_centroids(points, k, seed, key="line")),
                    on_round=lambda r, rows: write_centroid_lines(spark, rows, os.path.join(output_path, f"round-{r}")))
    print(f"rounds used: {run.rounds_used}, converged: {run.converged}")
    cluster = km.nearest_cluster(F.col("x"), F.col("y"), run.centroids())
    labelled = points.withColumn("label", F.concat(F.lit("C"), cluster.cast("string")))
    labelled.select(F.concat_ws(",", "label", "line")).write.text(os.path.join(output_path, "labelled"))
    return labelled.select("label", "x", "y")

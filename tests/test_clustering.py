"""K-means and silhouette: golden cases, brute force in numpy, and SQL for the seeds."""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pytest

from kestrel.operators import clustering as km
from kestrel.plans import clustering as plans
from kestrel.sources.schemas import POINTS
from kestrel.sources.tables import load_table
from tests.conftest import assert_same_rows


def _points(spark, rows):
    return spark.createDataFrame(rows, POINTS)


def test_golden_round_and_convergence(spark):
    pts = _points(spark, [(1, 0.0, 0.0), (2, 0.0, 2.0), (3, 10.0, 0.0), (4, 10.0, 2.0)])
    init = [(0, 0.0, 0.0), (1, 10.0, 0.0), (2, 100.0, 100.0)]
    run = km.kmeans(pts, 3, max_rounds=1, init=init)
    assert run.final == [(0, 0.0, 1.0, 2), (1, 10.0, 1.0, 2), (2, 100.0, 100.0, 0)]
    assert km.kmeans(pts, 3, max_rounds=10, threshold=1, init=init).rounds_used == 1
    stopped = km.kmeans(pts, 3, max_rounds=10, threshold=0, init=init)
    assert (stopped.rounds_used, stopped.converged) == (2, True)
    tie = km.assign_nearest(_points(spark, [(9, 5.0, 0.0)]), init).collect()[0]
    assert tie.cluster == 0


def test_golden_silhouette(spark):
    pts = spark.createDataFrame([(1, 0.0, 0.0, 0), (2, 0.0, 2.0, 0), (3, 10.0, 0.0, 1), (4, 10.0, 2.0, 1)],
                                "point_id BIGINT, x DOUBLE, y DOUBLE, cluster INT")
    rows = km.silhouette(pts, tile_rows=1).collect()
    assert len(rows) == 4
    b = (10 + math.sqrt(104)) / 2
    for r in rows:
        assert r.a == pytest.approx(2.0)
        assert r.b == pytest.approx(b)
        assert r.score == pytest.approx(0.801961, abs=1e-6)


def test_silhouette_singletons_and_one_cluster(spark):
    one = spark.createDataFrame([(1, 0.0, 0.0, 0), (2, 3.0, 4.0, 0)], "point_id BIGINT, x DOUBLE, y DOUBLE, cluster INT")
    assert all(r.score is None and r.b is None for r in km.silhouette(one).collect())
    alone = spark.createDataFrame([(1, 0.0, 0.0, 0), (2, 3.0, 4.0, 1), (3, 3.0, 5.0, 1)],
                                  "point_id BIGINT, x DOUBLE, y DOUBLE, cluster INT")
    scores = {r.point_id: r for r in km.silhouette(alone).collect()}
    assert scores[1].score == 0.0 and scores[1].a == 0.0


def _numpy_kmeans(xy, init, rounds):
    cents = np.array([[x, y] for _, x, y in init], float)
    history = []
    for _ in range(rounds):
        d = ((xy[:, None, :] - cents[None, :, :]) ** 2).sum(-1)
        lab = d.argmin(1)
        new = cents.copy()
        sizes = []
        for c in range(len(cents)):
            members = xy[lab == c]
            sizes.append(len(members))
            if len(members):
                new[c] = members.mean(0)
        cents = new
        history.append((cents.copy(), sizes))
    return history


def test_fixed_rounds_match_numpy_on_table(spark, sf_dir):
    points = load_table(spark, sf_dir, "points")
    valid = np.array([(r.x, r.y) for r in km.valid_points(points).collect()], float)
    init = km.collect_centroids(km.seed_centroids(points, 5, 0))
    run = km.kmeans(points, 5, max_rounds=10, init=init)
    for r, (cents, sizes) in enumerate(_numpy_kmeans(valid, init, 10), start=1):
        got = run.rounds[r]
        assert [n for _, _, _, n in got] == sizes
        assert np.allclose([[x, y] for _, x, y, _ in got], cents)
    costs = [r.cost for r in km.costs_by_round(points, run).orderBy("round").collect()]
    assert all(b <= a + 1e-6 for a, b in zip(costs, costs[1:]))


def test_seed_centroids_match_sql(spark, sf_dir, odd_dir):
    for base in (sf_dir, odd_dir):
        assert_same_rows(km.seed_centroids(load_table(spark, base, "points"), 5, 0), km.KMEANS_SEED_CENTROIDS_SQL, base)


def test_points_validation_matches_sql(spark, odd_dir):
    _, quarantined = km.split_points(load_table(spark, odd_dir, "points"))
    assert_same_rows(quarantined, km.POINTS_VALIDATION_SQL, odd_dir)


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_silhouette_matches_brute_force(spark, folder, request):
    points = load_table(spark, request.getfixturevalue(folder), "points")
    assigned = plans.final_assignment(points).dropDuplicates(["point_id"])
    rows = assigned.collect()
    xy = np.array([(r.x, r.y) for r in rows])
    lab = np.array([r.cluster for r in rows])
    dist = np.sqrt(((xy[:, None, :] - xy[None, :, :]) ** 2).sum(-1))
    want = {}
    for i, r in enumerate(rows):
        own = (lab == lab[i]) & (np.arange(len(rows)) != i)
        a = dist[i, own].mean() if own.any() else 0.0
        b = min(dist[i, lab == c].mean() for c in set(lab) if c != lab[i])
        want[r.point_id] = 0.0 if not own.any() else (b - a) / max(a, b)
    got = {r.point_id: r.score for r in km.silhouette(assigned, tile_rows=150).collect()}
    assert got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], abs=1e-9) for k in want)
    by_cluster = {r.cluster: r for r in km.silhouette_by_cluster(km.silhouette(assigned, tile_rows=150)).collect()}
    for c in set(lab):
        members = [want[r.point_id] for r in rows if r.cluster == c]
        summary = by_cluster[int(c)]
        assert summary.points == len(members)
        assert summary.mean_silhouette == pytest.approx(float(np.mean(members)), abs=1e-9)
        assert (summary.min_silhouette, summary.max_silhouette) == (pytest.approx(min(members), abs=1e-9),
                                                                    pytest.approx(max(members), abs=1e-9))
    exact_mean = float(np.mean(list(want.values())))
    estimate = km.silhouette_estimate(assigned, sample_size=10_000).collect()[0]
    assert estimate.points == len(rows)
    assert estimate.mean_silhouette == pytest.approx(exact_mean, abs=1e-9)
    half = km.silhouette_estimate(assigned, sample_size=len(rows) // 2, tile_rows=150).collect()[0]
    assert half.points == len(rows)
    assert abs(half.mean_silhouette - exact_mean) <= max(0.05 * abs(exact_mean), 0.01)


def test_resume_gives_the_uninterrupted_result(spark, sf_dir, tmp_path):
    points = load_table(spark, sf_dir, "points")
    straight = plans.kmeans_fixed_rounds(spark, sf_dir)
    first, ran1 = plans.kmeans_durable(spark, points, str(tmp_path / "state"), max_new_rounds=5)
    second, ran2 = plans.kmeans_durable(spark, points, str(tmp_path / "state"))
    assert ran1 == [1, 2, 3, 4, 5] and ran2 == [6, 7, 8, 9, 10]
    assert sorted(map(tuple, second.collect())) == sorted(map(tuple, straight.collect()))


@pytest.mark.parametrize("stop_round", [0, 3, 10])
def test_every_stop_round_gives_the_same_rows(spark, sf_dir, stop_round):
    rows = plans.kmeans_resume_at_stop_round(spark, sf_dir, stop_round).collect()
    assert {(r.round, r.run) for r in rows} == {(i, 1 if i <= stop_round else 2) for i in range(1, 11)}
    assert sorted(tuple(r)[:5] for r in rows) == sorted(map(tuple, plans.kmeans_fixed_rounds(spark, sf_dir).collect()))


def test_saved_rounds_of_another_k_or_seed_are_not_continued(spark, sf_dir, tmp_path):
    points = load_table(spark, sf_dir, "points")
    for k, seed in ((5, 0), (4, 0), (5, 1)):
        rounds, ran = plans.kmeans_durable(spark, points, str(tmp_path), k, 2, seed)
        assert ran == [1, 2] and rounds.count() == 2 * k


def test_many_centroids_assign_like_numpy(spark):
    rng = np.random.default_rng(11)
    xy = rng.integers(0, 1000, size=(2000, 2)).astype(float)
    pts = _points(spark, [(i + 1, float(x), float(y)) for i, (x, y) in enumerate(xy)])
    cents = [(c, float(x), float(y)) for c, (x, y) in enumerate(rng.integers(0, 1000, size=(300, 2)))]
    got = {r.point_id: r.cluster for r in km.assign_nearest(pts, cents).collect()}
    cxy = np.array([(x, y) for _, x, y in cents])
    d = ((xy[:, None, :] - cxy[None, :, :]) ** 2).sum(-1)
    assert got == {i + 1: int(np.argmin(row)) for i, row in enumerate(d)}
    cost = km.cost(pts, cents)
    assert cost == pytest.approx(float(d.min(axis=1).sum()), rel=1e-12)


def _numpy_converge(xy, init, max_rounds, threshold):
    """Rounds until no centroid moves more than the threshold on either axis."""
    cents = np.array([[x, y] for _, x, y in init], float)
    for used in range(1, max_rounds + 1):
        (new, sizes), = _numpy_kmeans(xy, [(c, x, y) for c, (x, y) in enumerate(cents)], 1)
        moved = np.abs(new - cents).max()
        cents = new
        if moved <= threshold:
            return cents, sizes, used, True
    return cents, sizes, max_rounds, False


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_table_jobs_match_numpy_lloyd(spark, folder, request):
    base = request.getfixturevalue(folder)
    points = load_table(spark, base, "points")
    valid_rows = km.valid_points(points).collect()
    xy = np.array([(r.x, r.y) for r in valid_rows], float)
    init = km.collect_centroids(km.seed_centroids(points, 5, 0))
    cents, sizes, used, converged = _numpy_converge(xy, init, 20, 50)

    final = sorted(plans.kmeans_until_converged(spark, base).collect(), key=lambda r: r.cluster)
    assert [r.size for r in final] == sizes
    assert np.allclose([[r.x, r.y] for r in final], cents)
    assert all(r.rounds == used and r.converged == converged for r in final)

    labels = plans.kmeans_labelled_points(spark, base).collect()
    assert len(labels) == len(valid_rows)
    nearest = ((np.array([(r.x, r.y) for r in labels])[:, None, :] - cents[None, :, :]) ** 2).sum(-1).argmin(1)
    assert [r.label for r in labels] == [f"C{c}" for c in nearest]

    costs = [r.cost for r in plans.kmeans_cost_by_round(spark, base).orderBy("round").collect()]
    history = _numpy_kmeans(xy, init, 10)
    want = [float(((xy[:, None, :] - c[None, :, :]) ** 2).sum(-1).min(1).sum()) for c, _ in history]
    assert costs == pytest.approx(want, rel=1e-9)

    sweep = {r.k: r for r in plans.kmeans_k_sweep(spark, base).collect()}
    order = km.collect_centroids(km.seed_centroids(points, 8, 0))
    for k in range(2, 9):
        c_k, _, used_k, conv_k = _numpy_converge(xy, order[:k], 20, 50)
        assert (sweep[k].rounds, sweep[k].converged) == (used_k, conv_k)
        assert sweep[k].cost == pytest.approx(float(((xy[:, None, :] - c_k[None, :, :]) ** 2).sum(-1).min(1).sum()),
                                              rel=1e-9)


def test_seeds_of_a_table_full_of_copies(spark):
    # One point makes up nearly all rows, so the first limit lets through too few different points.
    rows = [(1, 5.0, 5.0)] * 4000 + [(i, float(i), 0.0) for i in range(2, 9)]
    seeds = km.seed_centroids(_points(spark, rows).repartition(4), 5).collect()
    order = sorted(range(1, 9), key=lambda i: hashlib.md5(f"0:{i}".encode()).hexdigest())
    assert [r.point_id for r in sorted(seeds, key=lambda r: r.cluster)] == order[:5]
    assert km.seed_centroids(_points(spark, rows), 20).count() == 8
    assert km.seed_centroids(_points(spark, []), 5).collect() == []


def test_plain_lines(spark, tmp_path):
    rng = np.random.default_rng(3)
    lines = [f"{x},{y}" for x, y in rng.integers(0, 400, size=(300, 2))] + ["0.5,-2e1"] * 3 + ["7,7"] * 50
    # Made-up lines that hold no two finite numbers.
    unusable = ["", "3", "NaN,1", ",4", "1,2,3", "a,b", "1e999,2", " 1,2", "1d,2", "5,"]
    (tmp_path / "in.txt").write_text("\n".join(lines + unusable) + "\n")
    out = tmp_path / "out"
    result = plans.kmeans_plain_lines_job(spark, str(tmp_path / "in.txt"), str(out), k=4, threshold=1)

    order = sorted(set(lines), key=lambda line: hashlib.md5(f"0:{line}".encode()).hexdigest())
    xy = np.array([[float(v) for v in line.split(",")] for line in lines])
    init = [(c, *map(float, line.split(","))) for c, line in enumerate(order[:4])]
    cents, _, used, _ = _numpy_converge(xy, init, 20, 1)
    label = [f"C{c}" for c in ((xy[:, None, :] - cents[None]) ** 2).sum(-1).argmin(1)]
    assert sorted(map(tuple, result.collect())) == sorted((c, x, y) for c, (x, y) in zip(label, xy))
    read = lambda name: sorted(r.value for r in spark.read.text(str(out / name)).collect())
    assert read("labelled") == sorted(f"{c},{line}" for c, line in zip(label, lines))
    assert read("unusable") == sorted(unusable)
    assert len(read(f"round-{used}")) == 4 and not (out / f"round-{used + 1}").exists()


def test_silhouette_with_far_tiles_and_a_dense_spot(spark):
    rng = np.random.default_rng(5)
    xy = np.round(np.r_[rng.random((500, 2)) * 1000, rng.normal(300, 2, (200, 2)), np.full((20, 2), 700.0)], 3)
    cluster = (xy[:, 0] > 500) + 2 * (xy[:, 1] > 500)
    frame = spark.createDataFrame([(i, float(x), float(y), int(c)) for i, ((x, y), c) in enumerate(zip(xy, cluster))],
                                  "point_id long, x double, y double, cluster int")
    distances = np.sqrt(((xy[:, None] - xy) ** 2).sum(2))
    found = km.silhouette(frame, tile_rows=10).collect()
    assert len(found) == len(xy)
    for row in found:
        i, own = row.point_id, row.cluster
        means = {c: distances[i, cluster == c].sum() / ((cluster == c).sum() - (c == own)) for c in range(4)}
        a, b = means.pop(own), min(means.values())
        assert (row.a, row.b, row.score) == pytest.approx((a, b, (b - a) / max(a, b)), rel=1e-8, abs=1e-9)

"""Regression: metric formulas, the keyed split, and models on a planted signal."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from kestrel.operators import regression as reg
from kestrel.operators import retail
from kestrel.plans import regression as plans
from kestrel.sources.tables import load_table
from tests.conftest import assert_same_rows


def test_metric_formulas(spark):
    preds = spark.createDataFrame([("m", 1.0, 1.0), ("m", 2.0, 2.0), ("m", 3.0, 5.0), ("one", 4.0, 3.0)],
                                  "model STRING, label DOUBLE, prediction DOUBLE")
    got = {r.model: r for r in reg.regression_metrics(preds).collect()}
    assert got["m"].rmse == pytest.approx(math.sqrt(4 / 3))
    assert got["m"].r2 == pytest.approx(-1.0)
    assert got["m"].mae == pytest.approx(2 / 3)
    assert got["one"].r2 is None


def test_assembled_features_and_split_match_sql(spark, sf_dir, odd_dir):
    for base in (sf_dir, odd_dir):
        rows = retail.purchase_features(load_table(spark, base, "purchases"), load_table(spark, base, "customers"))
        assembled = reg.assemble_features(rows)
        assert_same_rows(assembled, reg.ASSEMBLE_PURCHASE_FEATURES_SQL, base)
        assert_same_rows(reg.split_by_key(assembled).select("trans_id", "split"), reg.TRAIN_TEST_SPLIT_BY_KEY_SQL, base)


def test_split_is_disjoint_complete_and_partition_independent(spark, sf_dir):
    rows = retail.purchase_features(load_table(spark, sf_dir, "purchases"), load_table(spark, sf_dir, "customers"))
    a = reg.split_by_key(reg.assemble_features(rows)).select("trans_id", "split")
    b = reg.split_by_key(reg.assemble_features(rows.repartition(5))).select("trans_id", "split")
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.count() == rows.where(F.col("age").isNotNull() & F.col("salary").isNotNull()
                                   & F.col("trans_total").isNotNull()).count()


def test_models_recover_a_planted_signal(spark):
    base = spark.range(1, 3001).select(
        F.col("id").alias("trans_id"), (F.col("id") % 97).alias("cust_id"),
        (25 + F.col("id") % 60).cast("long").alias("age"), (1000 + F.col("id") * 37 % 5000).cast("long").alias("salary"),
        (1 + F.col("id") % 15).cast("long").alias("item_num"))
    rows = base.withColumn("trans_total", (100 * F.col("item_num") + 2 * F.col("age")).cast("double"))
    metrics, counts = reg.fit_and_score(reg.split_by_key(reg.assemble_features(rows)))
    assert counts["train"] + counts["test"] == counts["all"] == 3000
    for r in metrics.collect():
        assert r.r2 > 0.9, r
        assert r.mae <= r.rmse + 1e-9


def test_table_models_predict_exactly_the_held_out_rows(spark, sf_dir):
    from kestrel.plans import regression as jobs

    split = {r.trans_id: r.split for r in jobs.train_test_split_by_key(spark, sf_dir).collect()}
    held_out = {t for t, side in split.items() if side == "test"}
    totals = {r.trans_id: r.trans_total for r in load_table(spark, sf_dir, "purchases").collect()}
    for build in (jobs.linear_regression_model, jobs.tree_regression_model, jobs.gbt_regression_model):
        rows = build(spark, sf_dir).collect()
        assert {r.trans_id for r in rows} == held_out
        assert all(r.label == totals[r.trans_id] and math.isfinite(r.prediction) for r in rows)
    for job in (jobs.purchase_total_regression, jobs.purchase_total_random_split):
        metrics = {r.model: r for r in job(spark, sf_dir).collect()}
        assert set(metrics) == {"linear", "tree", "gbt"}
        assert all(math.isfinite(m.rmse) and math.isfinite(m.mae) and m.rmse >= m.mae for m in metrics.values())


@pytest.mark.parametrize("folder", ["sf_dir", "odd_dir"])
def test_missing_totals_are_predicted(spark, folder, request, tmp_path):
    base = request.getfixturevalue(folder)
    purchases, customers = load_table(spark, base, "purchases"), load_table(spark, base, "customers")
    found = plans.predict_missing_totals(purchases, customers, str(tmp_path / "model")).collect()
    known = {r.id for r in customers.where("age IS NOT NULL AND salary IS NOT NULL").collect()}
    missing = purchases.where("trans_total IS NULL AND item_num IS NOT NULL").collect()
    assert sorted(r.trans_id for r in found) == sorted({r.trans_id for r in missing if r.cust_id in known}) and found
    assert len({r.model for r in found}) == 1
    # The prediction is close to what purchases with as many items usually cost.
    usual = {r.item_num: r.mean for r in purchases.groupBy("item_num").agg(F.avg("trans_total").alias("mean")).collect()}
    items = {r.trans_id: r.item_num for r in missing}
    off = [abs(r.predicted_total - usual[items[r.trans_id]]) / usual[items[r.trans_id]] for r in found]
    assert sum(off) / len(off) <= 0.5


def test_the_saved_model_is_the_best_one(spark, tmp_path, capsys):
    # Totals follow the age in a curve that only the trees can learn.
    rows = spark.range(2000).selectExpr("id AS trans_id", "id % 83 + 18 AS cust_id", "pow(id % 83 - 40, 2) * 1.0D AS total", "id % 7 AS item_num")
    purchases = rows.selectExpr("trans_id", "cust_id", "IF(trans_id % 100 = 0, NULL, total) AS trans_total", "item_num")
    customers = spark.range(18, 101).selectExpr("id", "id AS age", "100 AS salary")
    found = plans.predict_missing_totals(purchases.union(purchases.where("trans_id = 0")), customers, str(tmp_path / "model")).collect()
    errors = {line.split(":")[0]: float(line.split()[-5]) for line in capsys.readouterr().out.splitlines() if "squared" in line}
    assert len(found) == 20 and {r.model for r in found} == {min(errors, key=errors.get)} and len(errors) == 3
    assert errors["linear"] > 2 * min(errors.values())

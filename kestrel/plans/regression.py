"""The purchase-total regression job and its steps over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators import regression as reg
from kestrel.operators import retail
from kestrel.plans.retail import _normalise_customers, _normalise_purchases
from kestrel.session import saved, scratch_path
from kestrel.sources import files
from kestrel.sources.tables import load_table


def _assembled(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = retail.purchase_features(load_table(spark, tables_dir, "purchases"), load_table(spark, tables_dir, "customers"))
    return reg.assemble_features(rows)


def assemble_purchase_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _assembled(spark, tables_dir)


def train_test_split_by_key(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    split = reg.split_by_key(_assembled(spark, tables_dir), seed=seed)
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    print(f"rows: {sum(counts.values())}, train: {counts.get('train', 0)}, test: {counts.get('test', 0)}")
    return split.select("trans_id", "split")


def _model_predictions(spark: SparkSession, tables_dir: str, fit) -> DataFrame:
    vectors = reg.as_vectors(reg.split_by_key(_assembled(spark, tables_dir)))
    train = vectors.where(F.col("split") == "train")
    test = vectors.where(F.col("split") == "test")
    _, scored = fit(train, test)
    return scored.select("trans_id", "label", "prediction")


def linear_regression_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_predictions(spark, tables_dir, reg.linear_regression)


def tree_regression_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_predictions(spark, tables_dir, reg.tree_regression)


def gbt_regression_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_predictions(spark, tables_dir, reg.gbt_regression)


def purchase_total_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join, assemble, keyed split, three fits, three scores. -> model, rmse, r2, mae"""
    metrics, counts = reg.fit_and_score(reg.split_by_key(_assembled(spark, tables_dir)))
    print(f"rows: {counts['all']}, train: {counts['train']}, test: {counts['test']}")
    return metrics


def purchase_total_random_split(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """The same job with Spark's seeded random 80/20 split (which depends on partitioning)."""
    # Both sides of the split read the joined rows, and must read the same ones.
    assembled = saved(_assembled(spark, tables_dir), "assembled-purchases")
    train, test = assembled.randomSplit([0.8, 0.2], seed=seed)
    marked = (train.withColumn("split", F.lit("train"))
              .unionByName(test.withColumn("split", F.lit("test"))))
    metrics, counts = reg.fit_and_score(marked)
    print(f"rows: {counts['all']}, train: {counts['train']}, test: {counts['test']}")
    return metrics


def purchase_total_regression_job(spark: SparkSession, customers_csv: str, purchases_csv: str) -> DataFrame:
    """The regression job from CSV files with a header and inferred types."""
    customers = _normalise_customers(files.read_csv_inferred(spark, customers_csv))
    purchases = _normalise_purchases(files.read_csv_inferred(spark, purchases_csv, multi_line=True))
    assembled = reg.assemble_features(retail.purchase_features(purchases, customers))
    metrics, counts = reg.fit_and_score(reg.split_by_key(assembled))
    print(f"rows: {counts['all']}, train: {counts['train']}, test: {counts['test']}")
    metrics.show(truncate=False)
    return metrics


def predict_missing_totals(purchases: DataFrame, customers: DataFrame, model_path: str, seed: int = 0) -> DataFrame:
    """Predict the total of each purchase without one, with the best of the three models.

    The models are fitted and compared as in the regression job. The one with the lowest error on the test rows is
    saved to ``model_path``, which must not exist, and loaded from there to predict, as a later run would. Purchases
    without an item count, or whose customer's age or salary isn't known, are left out; a purchase that was delivered
    twice gets one row. -> trans_id, cust_id, model, predicted_total
    """
    rows = retail.purchase_features(purchases, customers)
    models, metrics, _ = reg.fit_models(reg.split_by_key(reg.assemble_features(rows), seed=seed), seed)
    errors = {r["model"]: r["rmse"] for r in metrics.collect()}
    for name, rmse in sorted(errors.items()):
        print(f"{name}: root mean squared error {rmse:.4f} on the test rows")
    best = min(models, key=lambda name: errors.get(name, float("inf")))
    models[best].save(model_path)
    model = type(models[best]).load(model_path)
    missing = reg.with_features(rows.where("trans_total IS NULL")).dropDuplicates(["trans_id"])
    predicted = model.transform(reg.as_vectors(missing.select("trans_id", "cust_id", "features")))
    return predicted.select("trans_id", "cust_id", F.lit(best).alias("model"), F.col("prediction").alias("predicted_total"))


def missing_total_prediction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted totals for the purchases of a folder of tables; the model stays under the checkpoint folder."""
    purchases, customers = (load_table(spark, tables_dir, name) for name in ("purchases", "customers"))
    return predict_missing_totals(purchases, customers, scratch_path(spark, "purchase-total-model"))

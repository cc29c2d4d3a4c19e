"""Regression of purchase total on customer age, salary and basket size (Spark ML).

Features are assembled unscaled; the split is a hash of the key, so it does not depend on how
the rows are partitioned. The assembled rows are cached once for the three fits.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions import md5_prefix_number

FEATURE_COLUMNS = ("age", "salary", "item_num")


def assemble_features(rows: DataFrame, cols: tuple[str, ...] = FEATURE_COLUMNS, label: str = "trans_total") -> DataFrame:
    """Rows with all features and the label present, features as an array of doubles.

    -> trans_id, cust_id, features, label
    """
    return with_features(rows.where(F.col(label).isNotNull()), cols).select(
        "trans_id", "cust_id", "features", F.col(label).cast("double").alias("label"))


def with_features(rows: DataFrame, cols: tuple[str, ...] = FEATURE_COLUMNS) -> DataFrame:
    """Rows that have all features, which become an array of doubles in the column ``features``."""
    for c in cols:
        rows = rows.where(F.col(c).isNotNull())
    return rows.withColumn("features", F.array(*[F.col(c).cast("double") for c in cols]))


ASSEMBLE_PURCHASE_FEATURES_SQL = """
SELECT p.trans_id, p.cust_id,
       [CAST(c.age AS DOUBLE), CAST(c.salary AS DOUBLE), CAST(p.item_num AS DOUBLE)] AS features,
       p.trans_total AS label
FROM purchases p JOIN customers c ON p.cust_id = c.id
WHERE c.age IS NOT NULL AND c.salary IS NOT NULL AND p.item_num IS NOT NULL AND p.trans_total IS NOT NULL
"""


def as_vectors(assembled: DataFrame, width: int = len(FEATURE_COLUMNS)) -> DataFrame:
    """Turn the array column into the ML vector column the estimators read."""
    spread = assembled.select("*", *[F.col("features")[i].alias(f"_f{i}") for i in range(width)]).drop("features")
    return VectorAssembler(inputCols=[f"_f{i}" for i in range(width)], outputCol="features").transform(spread) \
        .drop(*[f"_f{i}" for i in range(width)])


def split_by_key(df: DataFrame, key: str = "trans_id", train: float = 0.8, seed: int = 0) -> DataFrame:
    """Add ``split`` = 'train' or 'test' from the MD5 of '<seed>:<key>'.

    A row is 'train' when the first 8 hex digits, read as an unsigned number, are below
    ceil(train * 2^32) (cccccccd hex for 0.8). Rows sharing a key land on the same side.
    """
    threshold = int(-(-train * (1 << 32) // 1))
    side = F.when(md5_prefix_number(seed, F.col(key)) < F.lit(threshold), F.lit("train")).otherwise(F.lit("test"))
    return df.withColumn("split", side)


TRAIN_TEST_SPLIT_BY_KEY_SQL = """
SELECT p.trans_id,
       CASE WHEN CAST(('0x' || substr(md5('0:' || CAST(p.trans_id AS VARCHAR)), 1, 8)) AS UBIGINT) < 3435973837
            THEN 'train' ELSE 'test' END AS split
FROM purchases p JOIN customers c ON p.cust_id = c.id
WHERE c.age IS NOT NULL AND c.salary IS NOT NULL AND p.item_num IS NOT NULL AND p.trans_total IS NOT NULL
"""


def linear_regression(train: DataFrame, test: DataFrame):
    """Elastic net: strength 0.3, mixing 0.8, standardised penalty, at most 10 iterations."""
    model = LinearRegression(featuresCol="features", labelCol="label", maxIter=10, regParam=0.3,
                             elasticNetParam=0.8, standardization=True, fitIntercept=True).fit(train)
    return model, model.transform(test)


def tree_regression(train: DataFrame, test: DataFrame, seed: int = 0):
    """One regression tree: depth 5, 32 bins, variance impurity, one row per leaf at least."""
    model = DecisionTreeRegressor(featuresCol="features", labelCol="label", maxDepth=5, maxBins=32,
                                  impurity="variance", minInstancesPerNode=1, seed=seed).fit(train)
    return model, model.transform(test)


def gbt_regression(train: DataFrame, test: DataFrame, seed: int = 0):
    """Ten boosted trees: squared loss, step 0.1, depth 5, 32 bins, no row subsampling."""
    model = GBTRegressor(featuresCol="features", labelCol="label", maxIter=10, stepSize=0.1, maxDepth=5,
                         maxBins=32, lossType="squared", subsamplingRate=1.0, seed=seed).fit(train)
    return model, model.transform(test)


def regression_metrics(predictions: DataFrame) -> DataFrame:
    """RMSE, R-squared and MAE per model in one aggregation.

    Input columns: model, label, prediction. R-squared is NULL when the labels do not vary
    (for example a single test row). -> model, rmse, r2, mae
    """
    e = F.col("label") - F.col("prediction")
    stats = predictions.groupBy("model").agg(F.avg(e * e).alias("mse"), F.avg(F.abs(e)).alias("mae"),
                                             F.var_pop("label").alias("var"))
    r2 = F.lit(1.0) - F.try_divide(F.col("mse"), F.when(F.col("var") > 0, F.col("var")))
    return stats.select("model", F.sqrt("mse").alias("rmse"), r2.alias("r2"), "mae")


def fit_models(assembled: DataFrame, seed: int = 0) -> tuple[dict, DataFrame, dict[str, int]]:
    """Fit the three models on the 'train' rows of an assembled, split table; score on 'test'.

    Returns (models by name, metrics per model, row counts of all rows, the training set and the test set).
    """
    # The joined, assembled rows are cached once; both sides are filters of that cache, so the
    # join runs once for all fits (and is rebuilt from its lineage if an executor is lost).
    vectors = as_vectors(assembled).persist()
    train = vectors.where(F.col("split") == "train")
    test = vectors.where(F.col("split") == "test")
    try:
        # Every row is on exactly one side, so the total needs no scan of its own.
        counts = {"train": train.count(), "test": test.count()}
        counts["all"] = counts["train"] + counts["test"]
        models, predictions = {}, []
        for name, fit in (("linear", linear_regression), ("tree", lambda a, b: tree_regression(a, b, seed)),
                          ("gbt", lambda a, b: gbt_regression(a, b, seed))):
            models[name], scored = fit(train, test)
            predictions.append(scored.select(F.lit(name).alias("model"), "label", "prediction"))
        scored_all = predictions[0].unionByName(predictions[1]).unionByName(predictions[2])
        # Three rows of model scores: small enough to hold on the driver once the models exist.
        metrics = scored_all.sparkSession.createDataFrame(
            [tuple(r) for r in regression_metrics(scored_all).collect()],
            "model STRING, rmse DOUBLE, r2 DOUBLE, mae DOUBLE")
        return models, metrics, counts
    finally:
        vectors.unpersist()


def fit_and_score(assembled: DataFrame, seed: int = 0) -> tuple[DataFrame, dict[str, int]]:
    """As ``fit_models``, for the metrics and row counts alone."""
    return fit_models(assembled, seed)[1:]

"""Shop reports as runnable jobs over a folder of tables, and the whole shop report job."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from kestrel.operators import dominance, retail
from kestrel.sources import files
from kestrel.sources.tables import load_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_table(spark, tables_dir, name)


def purchases_up_to_cap(spark: SparkSession, tables_dir: str, max_total: float = 600) -> DataFrame:
    return retail.purchases_up_to(_t(spark, tables_dir, "purchases"), max_total)


def spend_by_basket_size(spark: SparkSession, tables_dir: str, max_total: float = 600) -> DataFrame:
    return retail.spend_by_item_count(_t(spark, tables_dir, "purchases"), max_total)


def approx_spend_by_basket_size(spark: SparkSession, tables_dir: str, max_total: float = 600) -> DataFrame:
    return retail.approx_spend_by_item_count(_t(spark, tables_dir, "purchases"), max_total)


def young_cohort_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.cohort_spend(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "customers"))


def cohort_dominance_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    cohort = retail.cohort_spend(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "customers"))
    return retail.dominance_pairs(cohort)


def cohort_dominance_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many others each young customer dominates, and how many dominate them."""
    return dominance.cohort_dominance_counts(young_cohort_spend(spark, tables_dir))


def purchase_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.purchase_features(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "customers"))


def customer_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return retail.customer_spend_summary(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "customers"))


def top_spending_customers(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return retail.top_spending_customers(_t(spark, tables_dir, "purchases"), _t(spark, tables_dir, "customers"), n)


def purchases_orphan_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, quarantined = retail.split_orphan_purchases(_t(spark, tables_dir, "purchases"),
                                                   _t(spark, tables_dir, "customers"))
    return quarantined


def quarantine_orphan_purchases(purchases: DataFrame, customers: DataFrame, clean_path: str,
                                quarantine_path: str) -> DataFrame:
    """Write clean purchases and quarantined ones (with reason) as Parquet tables.

    The marked rows are computed once per write; returns the quarantined rows read back.
    """
    clean, quarantined = retail.split_orphan_purchases(purchases, customers)
    clean.write.mode("errorifexists").parquet(clean_path)
    quarantined.write.mode("errorifexists").parquet(quarantine_path)
    return purchases.sparkSession.read.parquet(quarantine_path)


# Columns of the written young-cohort totals, read back by the dominance-pairs step.
COHORT_SCHEMA = StructType([StructField("cust_id", LongType()), StructField("age", LongType()),
                            StructField("total_amount", DoubleType()), StructField("total_items", LongType())])


def retail_report_job(spark: SparkSession, customers_csv: str, purchases_csv: str, out_dir: str,
                      max_total: float = 600, min_age: int = 18, max_age: int = 25) -> DataFrame:
    """The whole shop report from CSV files with a header (types inferred from the values).

    Capped purchases, cohort totals and dominance pairs are written as CSV with a header; each
    write fails if its folder exists. Spend by basket size is shown to the client. Later steps
    read the files written by earlier ones, so each step's input is what the report says it is.
    Descriptions of purchases may hold line breaks.
    -> report, rows
    """
    customers = _normalise_customers(files.read_csv_inferred(spark, customers_csv))
    purchases = _normalise_purchases(files.read_csv_inferred(spark, purchases_csv, multi_line=True))
    capped_path = os.path.join(out_dir, "capped_purchases")
    cohort_path = os.path.join(out_dir, "young_cohort")
    pairs_path = os.path.join(out_dir, "dominance_pairs")

    files.write_csv(retail.purchases_up_to(purchases, max_total), capped_path)
    capped = files.read_csv_with_schema(spark, capped_path, purchases.schema, multi_line=True)
    # Shown and counted: kept after the first computation (rebuilt from its lineage if lost).
    by_size = retail.spend_by_item_count(capped, max_total).persist()
    try:
        by_size.show(truncate=False)
        by_size_rows = by_size.count()
    finally:
        by_size.unpersist()
    files.write_csv(retail.cohort_spend(capped, customers, min_age, max_age, max_total), cohort_path)
    cohort = files.read_csv_with_schema(spark, cohort_path, COHORT_SCHEMA)
    files.write_csv(retail.dominance_pairs(cohort, min_age), pairs_path)

    counts = [
        ("capped_purchases", capped.count()),
        ("spend_by_basket_size", by_size_rows),
        ("young_cohort", cohort.count()),
        ("dominance_pairs", spark.read.option("header", True).csv(pairs_path).count()),
    ]
    return spark.createDataFrame(counts, "report STRING, rows BIGINT")


def _normalise_customers(df: DataFrame) -> DataFrame:
    """Map header names such as ID, Name, Age, CountryCode, Salary onto the column names used here."""
    renames = {"ID": "id", "Name": "name", "Age": "age", "CountryCode": "country_code", "Salary": "salary"}
    out = df
    for old, new in renames.items():
        if old in out.columns:
            out = out.withColumnRenamed(old, new)
    return out.select(F.col("id").cast("long"), F.col("name").cast("string"), F.col("age").cast("long"),
                      F.col("country_code").cast("int"), F.col("salary").cast("long"))


def _normalise_purchases(df: DataFrame) -> DataFrame:
    renames = {"TransID": "trans_id", "CustID": "cust_id", "TransTotal": "trans_total", "ItemNum": "item_num",
               "TransDesc": "trans_desc"}
    out = df
    for old, new in renames.items():
        if old in out.columns:
            out = out.withColumnRenamed(old, new)
    return out.select(F.col("trans_id").cast("long"), F.col("cust_id").cast("long"),
                      F.col("trans_total").cast("double"), F.col("item_num").cast("long"),
                      F.col("trans_desc").cast("string"))

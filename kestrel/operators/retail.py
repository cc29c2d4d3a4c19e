"""Shop reports over customers and purchases.

Customer 2 alone can make a large share of all purchases, so per-customer totals are always
aggregated (two-phase, combined inside map tasks) before they meet the customer table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions import floor_div
from kestrel.session import saved

# Quantile sketches are off by at most one in this many ranks.
SKETCH_ACCURACY = 10_000


def purchases_up_to(purchases: DataFrame, max_total: float = 600) -> DataFrame:
    """Purchases whose total is at most the cap (inclusive); NULL totals drop out."""
    return purchases.where(F.col("trans_total") <= F.lit(max_total))


PURCHASES_UP_TO_CAP_SQL = """
SELECT trans_id, cust_id, trans_total, item_num, trans_desc FROM purchases WHERE trans_total <= 600
"""


def median_min_max_by_group(df: DataFrame, group_col: str, value_col: str, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Exact interpolated median, minimum and maximum of ``value_col`` per group, without sorting the groups.

    A quantile sketch, combined inside the map tasks, gives each group a bracket of values around its middle. Its
    rank error is at most n / accuracy, and the bracket reaches three times as far, so the median lies inside. A
    second pass counts the rows below the bracket and ranks only the values in it, about 6 n / accuracy rows.
    -> group_col, median, min, max
    """
    values = df.select(group_col, value_col).where(F.col(value_col).isNotNull())
    margin = 3 / accuracy
    groups = values.groupBy(group_col).agg(
        F.percentile_approx(value_col, [0.5 - margin, 0.5 + margin], accuracy).alias("bracket"),
        F.count(F.lit(1)).alias("n"), F.min(value_col).alias("min"), F.max(value_col).alias("max"))
    groups = saved(groups.withColumnRenamed(group_col, "in_group"), "brackets")
    low, high = F.col("bracket")[0], F.col("bracket")[1]
    same_group = values[group_col].eqNullSafe(F.col("in_group"))
    # Everything below the bracket becomes one NULL value, which comes first.
    counts = (values.join(groups, same_group).where(F.col(value_col) <= high)
              .groupBy(group_col, "n", "min", "max", F.when(F.col(value_col) >= low, F.col(value_col)).alias("value"))
              .agg(F.count(F.lit(1)).alias("copies")))
    up_to = F.sum("copies").over(Window.partitionBy(group_col).orderBy("value").rowsBetween(Window.unboundedPreceding, 0))
    ranked = counts.withColumn("last", up_to).withColumn("first", F.col("last") - F.col("copies") + 1)
    # The median is the mean of two positions, which are the same one in a group of odd size.
    positions = floor_div(F.col("n") + 1, 2), floor_div(F.col("n") + 2, 2)
    weight = sum(at.between(F.col("first"), F.col("last")).cast("double") for at in positions)
    return (ranked.where(weight > 0).groupBy(group_col, "min", "max")
            .agg((F.sum(F.col("value") * weight) / F.sum(weight)).alias("median")))


def exact_median_by_group(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Exact interpolated median of ``value_col`` per group. -> group_col, median"""
    return median_min_max_by_group(df, group_col, value_col).select(group_col, "median")


def spend_by_item_count(purchases: DataFrame, max_total: float = 600) -> DataFrame:
    """Exact median, minimum and maximum total per basket size over capped purchases.

    -> item_num, median_total, min_total, max_total
    """
    capped = purchases_up_to(purchases, max_total).select("item_num", "trans_total")
    stats = median_min_max_by_group(capped, "item_num", "trans_total")
    return stats.select("item_num", F.col("median").alias("median_total"), F.col("min").alias("min_total"),
                        F.col("max").alias("max_total"))


SPEND_BY_BASKET_SIZE_SQL = """
SELECT item_num, median(trans_total) AS median_total, min(trans_total) AS min_total,
       max(trans_total) AS max_total
FROM purchases WHERE trans_total <= 600 GROUP BY item_num
"""


def approx_spend_by_item_count(purchases: DataFrame, max_total: float = 600, accuracy: int = 10000) -> DataFrame:
    """As ``spend_by_item_count`` but with a bounded-memory quantile sketch for the median.

    The sketch's rank error is about n / accuracy. -> item_num, median_total, min_total, max_total
    """
    capped = purchases_up_to(purchases, max_total)
    return capped.groupBy("item_num").agg(
        F.percentile_approx("trans_total", 0.5, accuracy).alias("median_total"),
        F.min("trans_total").alias("min_total"), F.max("trans_total").alias("max_total"))


def customer_totals(purchases: DataFrame) -> DataFrame:
    """Per-customer purchase count, spend and items, combined map-side. -> cust_id, ..."""
    return purchases.groupBy("cust_id").agg(
        F.count(F.lit(1)).alias("purchase_count"),
        F.sum("trans_total").alias("total_amount"),
        F.sum("item_num").cast("long").alias("total_items"))


def cohort_spend(purchases: DataFrame, customers: DataFrame, min_age: int = 18, max_age: int = 25,
                 max_total: float = 600) -> DataFrame:
    """Capped spend and items per customer whose age is within the inclusive bounds.

    -> cust_id, age, total_amount, total_items
    """
    capped = purchases_up_to(purchases, max_total)
    totals = capped.groupBy("cust_id").agg(F.sum("trans_total").alias("total_amount"),
                                           F.sum("item_num").cast("long").alias("total_items"))
    young = (customers.where(F.col("age").between(min_age, max_age))
             .select(F.col("id").alias("cust_id"), "age"))
    return totals.join(young, "cust_id", "inner").select("cust_id", "age", "total_amount", "total_items")


YOUNG_COHORT_SPEND_SQL = """
SELECT p.cust_id, c.age, sum(p.trans_total) AS total_amount, CAST(sum(p.item_num) AS BIGINT) AS total_items
FROM purchases p JOIN customers c ON p.cust_id = c.id
WHERE p.trans_total <= 600 AND c.age BETWEEN 18 AND 25
GROUP BY p.cust_id, c.age
"""


def dominance_pairs(cohort: DataFrame, min_age: int = 18, salt_buckets: int = 16) -> DataFrame:
    """Ordered pairs (c1, c2) with c1 younger, spending more and buying fewer items than c2.

    Ages are whole numbers inside the cohort's bounds, so "younger" becomes an equi-join: each
    c2 row is repeated once for every age from ``min_age`` up to its own age minus one. Each
    age group is further split into ``salt_buckets`` pieces (c1 rows by a hash of their id, c2
    rows repeated per piece) so that a large age group is spread over many tasks instead of one.
    The amount and item tests run on the joined rows. All three tests are strict.
    -> c1_id, c2_id, age1, age2, total_amount1, total_amount2, total_item_count1, total_item_count2
    """
    c1 = cohort.select(F.col("cust_id").alias("c1_id"), F.col("age").alias("age1"),
                       F.col("total_amount").alias("total_amount1"),
                       F.col("total_items").alias("total_item_count1"),
                       F.pmod(F.xxhash64("cust_id"), F.lit(salt_buckets)).alias("salt"))
    c2 = (cohort.where(F.col("age") > F.lit(min_age))
          .select(F.col("cust_id").alias("c2_id"), F.col("age").alias("age2"),
                  F.col("total_amount").alias("total_amount2"),
                  F.col("total_items").alias("total_item_count2"),
                  F.explode(F.sequence(F.lit(min_age).cast("long"), F.col("age") - 1)).alias("younger_age"))
          .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salt_buckets - 1)).cast("array<long>"))))
    joined = c1.join(c2, (c1["age1"] == c2["younger_age"]) & (c1["salt"] == c2["salt"]), "inner")
    return (joined.where((F.col("total_amount1") > F.col("total_amount2"))
                         & (F.col("total_item_count1") < F.col("total_item_count2")))
            .select("c1_id", "c2_id", "age1", "age2", "total_amount1", "total_amount2",
                    "total_item_count1", "total_item_count2"))


COHORT_DOMINANCE_PAIRS_SQL = """
WITH cohort AS (
  SELECT p.cust_id, c.age, sum(p.trans_total) AS total_amount, CAST(sum(p.item_num) AS BIGINT) AS total_items
  FROM purchases p JOIN customers c ON p.cust_id = c.id
  WHERE p.trans_total <= 600 AND c.age BETWEEN 18 AND 25
  GROUP BY p.cust_id, c.age)
SELECT a.cust_id AS c1_id, b.cust_id AS c2_id, a.age AS age1, b.age AS age2,
       a.total_amount AS total_amount1, b.total_amount AS total_amount2,
       a.total_items AS total_item_count1, b.total_items AS total_item_count2
FROM cohort a JOIN cohort b
  ON a.age < b.age AND a.total_amount > b.total_amount AND a.total_items < b.total_items
"""


def purchase_features(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Every purchase with a customer, with that customer's age and salary.

    -> cust_id, trans_id, age, salary, item_num, trans_total
    """
    people = customers.select(F.col("id").alias("cust_id"), "age", "salary")
    return (purchases.join(people, "cust_id", "inner")
            .select("cust_id", "trans_id", "age", "salary", "item_num", "trans_total"))


PURCHASE_FEATURES_SQL = """
SELECT p.cust_id, p.trans_id, c.age, c.salary, p.item_num, p.trans_total
FROM purchases p JOIN customers c ON p.cust_id = c.id
"""


def customer_spend_summary(purchases: DataFrame, customers: DataFrame) -> DataFrame:
    """Count, spend and items for every customer, zeros for customers who bought nothing.

    -> id, purchase_count, total_amount, total_items
    """
    totals = customer_totals(purchases).withColumnRenamed("cust_id", "id")
    return (customers.select("id").join(totals, "id", "left")
            .select("id",
                    F.coalesce("purchase_count", F.lit(0)).cast("long").alias("purchase_count"),
                    F.coalesce("total_amount", F.lit(0.0)).alias("total_amount"),
                    F.coalesce("total_items", F.lit(0)).cast("long").alias("total_items")))


CUSTOMER_SPEND_SUMMARY_SQL = """
SELECT c.id, CAST(coalesce(t.purchase_count, 0) AS BIGINT) AS purchase_count,
       coalesce(t.total_amount, 0.0) AS total_amount, CAST(coalesce(t.total_items, 0) AS BIGINT) AS total_items
FROM customers c LEFT JOIN (
  SELECT cust_id, count(*) AS purchase_count, sum(trans_total) AS total_amount, sum(item_num) AS total_items
  FROM purchases GROUP BY cust_id) t ON c.id = t.cust_id
"""


def top_spending_customers(purchases: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The n customers with the highest total spend, ties by lower id. -> cust_id, name, age, total_amount"""
    totals = purchases.groupBy("cust_id").agg(F.sum("trans_total").alias("total_amount"))
    people = customers.select(F.col("id").alias("cust_id"), "name", "age")
    return (totals.join(people, "cust_id", "inner")
            .select("cust_id", "name", "age", "total_amount")
            .orderBy(F.col("total_amount").desc_nulls_last(), F.col("cust_id").asc())
            .limit(n))


TOP_SPENDING_CUSTOMERS_SQL = """
SELECT t.cust_id, c.name, c.age, t.total_amount
FROM (SELECT cust_id, sum(trans_total) AS total_amount FROM purchases GROUP BY cust_id) t
JOIN customers c ON t.cust_id = c.id
ORDER BY t.total_amount DESC NULLS LAST, t.cust_id ASC LIMIT 10
"""


def split_orphan_purchases(purchases: DataFrame, customers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantined): purchases tied to a customer, and the rest with a reason.

    One left join against the customer ids marks every purchase; both outputs read that result.
    """
    ids = customers.select(F.col("id").alias("known_id")).distinct()
    marked = purchases.join(ids, purchases["cust_id"] == ids["known_id"], "left")
    reason = (F.when(F.col("cust_id").isNull(), F.lit("missing customer"))
              .when(F.col("known_id").isNull(), F.lit("unknown customer")))
    marked = marked.withColumn("reason", reason).drop("known_id")
    clean = marked.where(F.col("reason").isNull()).drop("reason")
    quarantined = marked.where(F.col("reason").isNotNull())
    return clean, quarantined


PURCHASES_ORPHAN_QUARANTINE_SQL = """
SELECT p.trans_id, p.cust_id, p.trans_total, p.item_num, p.trans_desc,
       CASE WHEN p.cust_id IS NULL THEN 'missing customer' ELSE 'unknown customer' END AS reason
FROM purchases p
WHERE p.cust_id IS NULL OR p.cust_id NOT IN (SELECT id FROM customers)
"""


RETAIL_REPORT_JOB_SQL = f"""
SELECT 'capped_purchases' AS report, count(*) AS rows FROM ({PURCHASES_UP_TO_CAP_SQL.strip()})
UNION ALL SELECT 'spend_by_basket_size', count(*) FROM ({SPEND_BY_BASKET_SIZE_SQL.strip()})
UNION ALL SELECT 'young_cohort', count(*) FROM ({YOUNG_COHORT_SPEND_SQL.strip()})
UNION ALL SELECT 'dominance_pairs', count(*) FROM ({COHORT_DOMINANCE_PAIRS_SQL.strip()})
"""

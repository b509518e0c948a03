"""Purchase reports over the typed purchases table.

Inputs are the valid, de-duplicated purchases of `landing.load_purchases`.
Money is summed as exact decimals; refunds (negative prices) subtract.
Users and products are compared exactly: case and accents matter.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.fields import utc_day
from tessera.operators.profile import combine_rows, most_frequent, rank_rows
from tessera.plans.landing import PURCHASES_CTE, load_purchases
from tessera.session import materialize

MONEY = "decimal(18,2)"


def purchase_summary(purchases: DataFrame) -> DataFrame:
    """Purchases, distinct buyers, exact revenue (as a double) and the most
    often bought product with its count; ties go to the smallest product."""
    totals = purchases.agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.count_distinct("user").alias("n_users"),
        F.sum("price").alias("_revenue"))
    top = most_frequent(purchases, "product", "top_product_purchases").select(
        F.col("product").alias("top_product"), "top_product_purchases")
    row = combine_rows(totals, top)
    return row.select(
        F.col("n_purchases").cast("bigint").alias("n_purchases"),
        F.col("n_users").cast("bigint").alias("n_users"),
        F.col("_revenue").cast("double").alias("revenue"),
        "top_product", F.col("top_product_purchases").cast("bigint").alias("top_product_purchases"))


def report_by_day(purchases: DataFrame) -> DataFrame:
    """The purchase summary as it stood at the end of every UTC day on which purchases landed.

    Purchases are first counted per day, and per day and product. Running
    totals then take one row per day, and the product that leads on a day is
    the one that led before or one bought that day.
    """
    landed = purchases.withColumn("day", utc_day("arrived_at"))
    daily = landed.groupBy("day").agg(F.count("*").alias("n"), F.sum("price").alias("price"))
    buyers = landed.groupBy("user").agg(F.min("day").alias("day")).groupBy("day").agg(F.count("*").alias("new_users"))
    by_product = landed.groupBy("product", "day").agg(F.count("*").alias("n"))
    bought = by_product.withColumn("so_far", F.sum("n").over(Window.partitionBy("product").orderBy("day")))
    # Counts only grow, so the best of each day's products, kept as a running best, leads.
    rank = F.struct((-F.col("so_far")).alias("rank"), "product")
    best = bought.groupBy("day").agg(F.min(rank).alias("best"))
    days = daily.join(buyers, "day", "left").join(best, "day")
    so_far = Window.orderBy("day")  # one row for each day
    return days.select(
        "day", F.sum("n").over(so_far).alias("n_purchases"), F.sum(F.coalesce("new_users", F.lit(0))).over(so_far).alias("n_users"),
        F.sum("price").over(so_far).cast("double").alias("revenue"), F.min("best").over(so_far).alias("best")).select(
        "day", "n_purchases", "n_users", "revenue", F.col("best.product").alias("top_product"), (-F.col("best.rank")).alias("top_product_purchases"))


def purchase_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row purchase summary over all valid purchases."""
    return purchase_summary(load_purchases(spark, data_dir))


def association_rules(purchases: DataFrame, min_percent: int = 10) -> DataFrame:
    """(given, product, n_users, confidence, lift): which product the buyers of a set of products buy too.

    A user's basket is the set of all products bought, refunds aside. Rules come
    from the sets that at least `min_percent` percent of the baskets contain.
    """
    baskets = materialize(purchases.where("price > 0").groupBy("user").agg(F.collect_set("product").alias("items")))
    total = baskets.count()
    # The share is lowered by less than one basket, so that rounding loses no set at the limit.
    model = FPGrowth(itemsCol="items", minSupport=max(0.0, min_percent / 100 - 0.5 / max(1, total)), minConfidence=0.0).fit(baskets)
    return model.associationRules.select(
        F.array_sort("antecedent").alias("given"), F.col("consequent")[0].alias("product"),
        F.round(F.col("support") * total).cast("bigint").alias("n_users"), "confidence", "lift").where(F.col("n_users") * 100 >= min_percent * total)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules from products to one more that the same people buy, over all valid purchases."""
    return association_rules(load_purchases(spark, data_dir))


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every product with its purchases, ranked by count then product."""
    counts = load_purchases(spark, data_dir).groupBy("product").agg(
        F.count(F.lit(1)).alias("n_purchases"))
    return rank_rows(counts, [F.desc("n_purchases"), F.asc("product")]).select(
        "product", "n_purchases", "rank")


def spend_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: purchases, distinct products and exact total spent."""
    return load_purchases(spark, data_dir).groupBy("user").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.count_distinct("product").alias("n_products"),
        F.sum("price").cast(MONEY).alias("total_spent"))


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: purchases, refunds, distinct buyers and exact revenue."""
    return load_purchases(spark, data_dir).groupBy("product").agg(
        F.count(F.lit(1)).alias("n_purchases"),
        F.count_if(F.col("price") < 0).alias("n_refunds"),
        F.count_distinct("user").alias("n_users"),
        F.sum("price").cast(MONEY).alias("revenue"))


# -- equivalent SQL (DuckDB, landing tables as views) --------------------------
_P = f"WITH {PURCHASES_CTE} "

PURCHASE_REPORT_SQL = _P + """
SELECT count(*) AS n_purchases, count(DISTINCT "user") AS n_users,
       CAST(sum(price) AS DOUBLE) AS revenue,
       (SELECT product FROM purchases GROUP BY product ORDER BY count(*) DESC, product LIMIT 1)
         AS top_product,
       (SELECT count(*) FROM purchases GROUP BY product ORDER BY count(*) DESC, product LIMIT 1)
         AS top_product_purchases
FROM purchases"""
PRODUCT_POPULARITY_SQL = _P + """
SELECT product, count(*) AS n_purchases,
       CAST(row_number() OVER (ORDER BY count(*) DESC, product) AS INTEGER) AS rank
FROM purchases GROUP BY product"""
SPEND_BY_USER_SQL = _P + """
SELECT "user", count(*) AS n_purchases, count(DISTINCT product) AS n_products,
       CAST(sum(price) AS DECIMAL(18,2)) AS total_spent
FROM purchases GROUP BY "user" """
REVENUE_BY_PRODUCT_SQL = _P + """
SELECT product, count(*) AS n_purchases, count(*) FILTER (WHERE price < 0) AS n_refunds,
       count(DISTINCT "user") AS n_users, CAST(sum(price) AS DECIMAL(18,2)) AS revenue
FROM purchases GROUP BY product"""

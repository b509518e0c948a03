"""User and catalogue reports, and rating breakdowns joined to them.

Ratings are pre-aggregated per user or per item before any join, so a join
sees one row per id instead of every rating, and a hot user or item
cannot skew it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.profile import combine_rows, most_frequent, rank_rows
from tessera.plans.landing import (ITEMS_CTE, PURCHASES_CTE, RATINGS_CTE, USERS_CTE,
                                    load_purchases, load_ratings, upsert_items, upsert_users)


def user_summary(users: DataFrame) -> DataFrame:
    """Users (rows) and distinct genders, occupations and postal codes.

    An empty string is a value; case and trailing spaces make values differ.
    """
    return users.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.count_distinct("gender").alias("n_genders"),
        F.count_distinct("occupation").alias("n_occupations"),
        F.count_distinct("zip_code").alias("n_zip_codes"))


def user_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the current users table."""
    return user_summary(upsert_users(spark, data_dir))


def catalog_summary(items: DataFrame) -> DataFrame:
    """Items (counted before any date filter) and the release year held by
    the most items; ties go to the smallest year text."""
    n_items = items.agg(F.count(F.lit(1)).alias("n_items"))
    top = most_frequent(items, "release_year", "top_year_items").select(
        F.col("release_year").alias("top_year"), "top_year_items")
    row = combine_rows(n_items, top)
    return row.select(F.col("n_items").cast("bigint").alias("n_items"), "top_year",
                      F.col("top_year_items").cast("bigint").alias("top_year_items"))


def catalog_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the current catalogue."""
    return catalog_summary(upsert_items(spark, data_dir))


def release_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items per release year, ranked by count then year text."""
    counts = (upsert_items(spark, data_dir).filter(F.col("release_year").isNotNull())
              .groupBy("release_year").agg(F.count(F.lit(1)).alias("n_items")))
    return rank_rows(counts, [F.desc("n_items"), F.asc("release_year")]).select(
        "release_year", "n_items", "rank")


def _per_key(ratings: DataFrame, key: str) -> DataFrame:
    return ratings.groupBy(key).agg(F.count(F.lit(1)).alias("_n"),
                                    F.sum(F.col("rating").cast("bigint")).alias("_sum"))


def ratings_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, raters and mean rating by the rater's current occupation.

    Ratings whose user is unknown fall under a NULL occupation.
    """
    per_user = _per_key(load_ratings(spark, data_dir), "user_id")
    users = upsert_users(spark, data_dir).select("user_id", "occupation")
    joined = per_user.join(users, "user_id", "left")
    return joined.groupBy("occupation").agg(
        F.sum("_n").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_rating"))


def ratings_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings, rated items and mean rating by the item's release year.

    Ratings of unknown items or items without a year fall under NULL.
    """
    per_item = _per_key(load_ratings(spark, data_dir), "item_id")
    items = upsert_items(spark, data_dir).select("item_id", "release_year")
    joined = per_item.join(items, "item_id", "left")
    return joined.groupBy("release_year").agg(
        F.sum("_n").alias("n_ratings"), F.count(F.lit(1)).alias("n_items"),
        (F.sum("_sum") / F.sum("_n")).alias("mean_rating"))


def orphan_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid ratings whose user or item is not in the current tables.

    Per-id counts are anti-joined to the current tables, tagged and folded
    into one row by a single aggregation.
    """
    ratings = load_ratings(spark, data_dir)
    per_user = _per_key(ratings, "user_id")
    per_item = _per_key(ratings, "item_id")
    unknown_users = per_user.join(upsert_users(spark, data_dir).select("user_id"),
                                  "user_id", "left_anti")
    unknown_items = per_item.join(upsert_items(spark, data_dir).select("item_id"),
                                  "item_id", "left_anti")
    tagged = (per_user.select(F.lit("all").alias("kind"), "_n")
              .unionByName(unknown_users.select(F.lit("user").alias("kind"), "_n"))
              .unionByName(unknown_items.select(F.lit("item").alias("kind"), "_n")))
    kind = F.col("kind")
    return tagged.agg(
        F.coalesce(F.sum(F.when(kind == "all", F.col("_n"))), F.lit(0)).alias("n_ratings"),
        F.coalesce(F.sum(F.when(kind == "user", F.col("_n"))), F.lit(0)).alias("n_unknown_user"),
        F.coalesce(F.sum(F.when(kind == "item", F.col("_n"))), F.lit(0)).alias("n_unknown_item"),
        F.count_if(kind == "user").alias("n_unknown_users"),
        F.count_if(kind == "item").alias("n_unknown_items"))


def profile_columns(df: DataFrame, table_name: str, columns: list[str]) -> DataFrame:
    """(table_name, column_name, n_rows, n_distinct) for each column, from
    one aggregation over the table."""
    agg = df.agg(F.count(F.lit(1)).alias("n_rows"),
                 *[F.count_distinct(c).alias(f"d_{i}") for i, c in enumerate(columns)])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"d_{i}").alias("n_distinct"))
                      for i, c in enumerate(columns)])
    return agg.select(F.lit(table_name).alias("table_name"), "n_rows",
                      F.inline(pairs)).select("table_name", "column_name", "n_rows",
                                              "n_distinct")


def column_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct counts of the profiled columns of ratings, purchases
    and current users."""
    parts = [
        profile_columns(load_ratings(spark, data_dir), "ratings", ["user_id", "item_id", "rating"]),
        profile_columns(load_purchases(spark, data_dir), "purchases", ["user", "product"]),
        profile_columns(upsert_users(spark, data_dir), "users",
                        ["gender", "occupation", "zip_code"]),
    ]
    return reduce(DataFrame.unionByName, parts)


# -- equivalent SQL (DuckDB, landing tables as views) --------------------------
USER_REPORT_SQL = f"""WITH {USERS_CTE}
SELECT count(*) AS n_users, count(DISTINCT gender) AS n_genders,
       count(DISTINCT occupation) AS n_occupations, count(DISTINCT zip_code) AS n_zip_codes
FROM users"""
CATALOG_REPORT_SQL = f"""WITH {ITEMS_CTE}
SELECT count(*) AS n_items,
  (SELECT release_year FROM items WHERE release_year IS NOT NULL GROUP BY release_year
   ORDER BY count(*) DESC, release_year LIMIT 1) AS top_year,
  (SELECT count(*) FROM items WHERE release_year IS NOT NULL GROUP BY release_year
   ORDER BY count(*) DESC, release_year LIMIT 1) AS top_year_items
FROM items"""
RELEASE_YEAR_COUNTS_SQL = f"""WITH {ITEMS_CTE}
SELECT release_year, count(*) AS n_items,
       CAST(row_number() OVER (ORDER BY count(*) DESC, release_year) AS INTEGER) AS rank
FROM items WHERE release_year IS NOT NULL GROUP BY release_year"""
RATINGS_BY_OCCUPATION_SQL = f"""WITH {RATINGS_CTE}, {USERS_CTE}
SELECT u.occupation, count(*) AS n_ratings, count(DISTINCT r.user_id) AS n_users,
       avg(r.rating) AS mean_rating
FROM ratings r LEFT JOIN users u ON r.user_id = u.user_id GROUP BY u.occupation"""
RATINGS_BY_RELEASE_YEAR_SQL = f"""WITH {RATINGS_CTE}, {ITEMS_CTE}
SELECT i.release_year, count(*) AS n_ratings, count(DISTINCT r.item_id) AS n_items,
       avg(r.rating) AS mean_rating
FROM ratings r LEFT JOIN items i ON r.item_id = i.item_id GROUP BY i.release_year"""
ORPHAN_RATINGS_SQL = f"""WITH {RATINGS_CTE}, {USERS_CTE}, {ITEMS_CTE}
SELECT count(*) AS n_ratings,
       count(*) FILTER (WHERE u.user_id IS NULL) AS n_unknown_user,
       count(*) FILTER (WHERE i.item_id IS NULL) AS n_unknown_item,
       count(DISTINCT r.user_id) FILTER (WHERE u.user_id IS NULL) AS n_unknown_users,
       count(DISTINCT r.item_id) FILTER (WHERE i.item_id IS NULL) AS n_unknown_items
FROM ratings r LEFT JOIN users u ON r.user_id = u.user_id
LEFT JOIN items i ON r.item_id = i.item_id"""
COLUMN_DISTINCT_COUNTS_SQL = f"""WITH {RATINGS_CTE}, {PURCHASES_CTE}, {USERS_CTE}
SELECT 'ratings' AS table_name, 'user_id' AS column_name, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_distinct FROM ratings
UNION ALL SELECT 'ratings', 'item_id', count(*), count(DISTINCT item_id) FROM ratings
UNION ALL SELECT 'ratings', 'rating', count(*), count(DISTINCT rating) FROM ratings
UNION ALL SELECT 'purchases', 'user', count(*), count(DISTINCT "user") FROM purchases
UNION ALL SELECT 'purchases', 'product', count(*), count(DISTINCT product) FROM purchases
UNION ALL SELECT 'users', 'gender', count(*), count(DISTINCT gender) FROM users
UNION ALL SELECT 'users', 'occupation', count(*), count(DISTINCT occupation) FROM users
UNION ALL SELECT 'users', 'zip_code', count(*), count(DISTINCT zip_code) FROM users"""

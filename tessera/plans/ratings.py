"""Rating reports over the typed ratings table.

Inputs are the valid, de-duplicated ratings of `landing.load_ratings`. Ids
are compared exactly as written, so '010' and '10' are different users.
Per-key reports aggregate partially before shuffling, so the hot user (a
large share of all ratings) costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.fields import utc_day, utc_hour_start
from tessera.operators.profile import (count_by_key, match_rate, rank_rows, ratio_sort_keys,
                                       rows_per_key, top_k)
from tessera.operators.sketches import approx_distinct, approx_quantiles, heavy_hitters
from tessera.plans.landing import RATINGS_CTE, load_ratings


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Minimum, maximum and mean rating, and ratings per user and per item
    by truncating integer division. One row; all NULL for no ratings."""
    agg = ratings.agg(
        F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"),
        F.sum(F.col("rating").cast("bigint")).alias("_sum"), F.count(F.lit(1)).alias("_n"),
        F.count_distinct("user_id").alias("_users"), F.count_distinct("item_id").alias("_items"))
    return agg.select(
        "min_rating", "max_rating",
        F.when(F.col("_n") > 0, F.col("_sum") / F.col("_n")).alias("mean_rating"),
        rows_per_key(F.col("_n"), F.col("_users")).alias("ratings_per_user"),
        rows_per_key(F.col("_n"), F.col("_items")).alias("ratings_per_item"))


def rating_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row rating statistics."""
    return rating_summary(load_ratings(spark, data_dir))


def ratings_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ratings of every user with at least one valid rating."""
    return count_by_key(load_ratings(spark, data_dir), "user_id", "n_ratings")


def ratings_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of ratings of every item with at least one valid rating."""
    return count_by_key(load_ratings(spark, data_dir), "item_id", "n_ratings")


def top_items_by_ratings(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k items with the most ratings; ties go to the smaller item_id."""
    counts = count_by_key(load_ratings(spark, data_dir), "item_id", "n_ratings")
    return top_k(counts, [F.desc("n_ratings"), F.asc("item_id")], k).select(
        "item_id", "n_ratings", "rank")


def high_rating_share(spark: SparkSession, data_dir: str, threshold: int = 4) -> DataFrame:
    """Ratings at or above a threshold, all ratings, and their ratio."""
    return match_rate(load_ratings(spark, data_dir), F.col("rating") >= threshold)


def high_rating_rows_per_key(spark: SparkSession, data_dir: str,
                             threshold: int = 4) -> DataFrame:
    """Ratings at or above a threshold per distinct user and per distinct
    item among them, by truncating integer division; NULL when none."""
    high = load_ratings(spark, data_dir).filter(F.col("rating") >= threshold)
    agg = high.agg(F.count(F.lit(1)).alias("_n"), F.count_distinct("user_id").alias("_u"),
                   F.count_distinct("item_id").alias("_i"))
    return agg.select(rows_per_key(F.col("_n"), F.col("_u")).alias("rows_per_user"),
                      rows_per_key(F.col("_n"), F.col("_i")).alias("rows_per_item"))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings per rating value and their share of all ratings."""
    counts = count_by_key(load_ratings(spark, data_dir), "rating", "n")
    total = counts.agg(F.sum("n")).scalar()
    return counts.select("rating", "n", (F.col("n") / total).alias("share"))


def rating_stats_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: ratings, minimum, maximum and mean rating."""
    return load_ratings(spark, data_dir).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.min("rating").alias("min_rating"),
        F.max("rating").alias("max_rating"), F.avg("rating").alias("mean_rating"))


def rating_stats_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: ratings, distinct items, mean rating, first and last time."""
    return load_ratings(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("item_id").alias("n_items"),
        F.avg("rating").alias("mean_rating"), F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"))


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users made exactly n ratings, for every n that occurs."""
    per_user = count_by_key(load_ratings(spark, data_dir), "user_id", "n_ratings")
    return count_by_key(per_user, "n_ratings", "n_users")


def item_rating_leaderboard(spark: SparkSession, data_dir: str,
                            min_ratings: int = 20) -> DataFrame:
    """Items with at least `min_ratings` ratings, ranked by mean rating.

    The order is the exact fraction sum/count, descending, then count
    descending and item_id ascending; doubles could tie two different means.
    """
    stats = (load_ratings(spark, data_dir).groupBy("item_id")
             .agg(F.count(F.lit(1)).alias("n_ratings"),
                  F.sum(F.col("rating").cast("bigint")).alias("_sum"))
             .filter(F.col("n_ratings") >= min_ratings))
    keys = ratio_sort_keys(F.col("_sum"), F.col("n_ratings"))
    stats = stats.select("*", *[k.alias(f"_k{i}") for i, k in enumerate(keys)],
                         (F.col("_sum") / F.col("n_ratings")).alias("mean_rating"))
    order = [F.desc(f"_k{i}") for i in range(len(keys))] + [F.desc("n_ratings"),
                                                             F.asc("item_id")]
    return rank_rows(stats, order).select("item_id", "n_ratings", "mean_rating", "rank")


def daily_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of the rating's own time: ratings, users, mean rating."""
    return (load_ratings(spark, data_dir).withColumn("day", utc_day("rated_at"))
            .groupBy("day").agg(F.count(F.lit(1)).alias("n_ratings"),
                                F.count_distinct("user_id").alias("n_users"),
                                F.avg("rating").alias("mean_rating")))


def hourly_rating_counts(ratings: DataFrame, late_after_seconds: int = 25 * 3600) -> DataFrame:
    """On-time ratings per UTC hour of their own time: count, distinct users
    and mean rating. A rating is late, and left out, when it arrived more than
    `late_after_seconds` after the start of its hour."""
    hour = ratings.withColumn("window_start", utc_hour_start("rated_at"))
    late = F.col("arrived_at") > F.col("window_start") + F.make_dt_interval(secs=F.lit(late_after_seconds))
    return hour.filter(~late).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"))


def hourly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """On-time ratings per UTC hour, from the whole ratings table."""
    return hourly_rating_counts(load_ratings(spark, data_dir))


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Per (user_id, item_id): the latest rating and the pair's count.

    Latest by rated_at, then arrived_at, then larger file_name and line_no.
    """
    best = F.max(F.struct("rated_at", "arrived_at", "file_name", "line_no", "rating"))
    return (ratings.groupBy("user_id", "item_id")
            .agg(best.alias("_b"), F.count(F.lit(1)).alias("n_ratings"))
            .select("user_id", "item_id", F.col("_b.rating").alias("rating"),
                    F.col("_b.rated_at").alias("rated_at"), "n_ratings"))


def latest_rating_per_user_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each user's latest rating of each item, with the pair's count."""
    return latest_ratings(load_ratings(spark, data_dir))


def repeat_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and item pairs rated at least twice, with their rating range."""
    return (load_ratings(spark, data_dir).groupBy("user_id", "item_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.min("rating").alias("min_rating"),
                 F.max("rating").alias("max_rating"), F.min("rated_at").alias("first_rated_at"),
                 F.max("rated_at").alias("last_rated_at"))
            .filter(F.col("n_ratings") >= 2))


def rating_arrival_delays(spark: SparkSession, data_dir: str,
                          late_after_seconds: int = 86400) -> DataFrame:
    """Per UTC landing day: ratings, late ones, maximum and mean delay.

    The delay is arrived_at minus rated_at in whole seconds.
    """
    r = load_ratings(spark, data_dir).select(
        utc_day("arrived_at").alias("day"),
        (F.unix_seconds("arrived_at") - F.unix_seconds("rated_at")).alias("delay"))
    return r.groupBy("day").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_if(F.col("delay") > late_after_seconds).alias("n_late"),
        F.max("delay").alias("max_delay_seconds"),
        F.avg("delay").alias("mean_delay_seconds"))


# -- equivalent SQL (DuckDB, landing tables as views) --------------------------
_R = f"WITH {RATINGS_CTE} "

RATING_REPORT_SQL = _R + """
SELECT min(rating) AS min_rating, max(rating) AS max_rating,
       CAST(sum(rating) AS DOUBLE) / nullif(count(*), 0) AS mean_rating,
       CAST(count(*) // nullif(count(DISTINCT user_id), 0) AS BIGINT) AS ratings_per_user,
       CAST(count(*) // nullif(count(DISTINCT item_id), 0) AS BIGINT) AS ratings_per_item
FROM ratings"""
RATINGS_BY_USER_SQL = _R + "SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id"
RATINGS_BY_ITEM_SQL = _R + "SELECT item_id, count(*) AS n_ratings FROM ratings GROUP BY item_id"
TOP_ITEMS_BY_RATINGS_SQL = _R + """
SELECT item_id, n_ratings, CAST(row_number() OVER (ORDER BY n_ratings DESC, item_id) AS INTEGER) AS rank
FROM (SELECT item_id, count(*) AS n_ratings FROM ratings GROUP BY item_id)
QUALIFY rank <= 10"""
HIGH_RATING_SHARE_SQL = _R + """
SELECT count(*) FILTER (WHERE rating >= 4) AS n_matched, count(*) AS n,
       CAST(count(*) FILTER (WHERE rating >= 4) AS DOUBLE) / nullif(count(*), 0) AS rate
FROM ratings"""
HIGH_RATING_ROWS_PER_KEY_SQL = _R + """
SELECT CAST(count(*) // nullif(count(DISTINCT user_id), 0) AS BIGINT) AS rows_per_user,
       CAST(count(*) // nullif(count(DISTINCT item_id), 0) AS BIGINT) AS rows_per_item
FROM ratings WHERE rating >= 4"""
RATING_HISTOGRAM_SQL = _R + """
SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ratings GROUP BY rating"""
RATING_STATS_BY_ITEM_SQL = _R + """
SELECT item_id, count(*) AS n_ratings, min(rating) AS min_rating, max(rating) AS max_rating,
       avg(rating) AS mean_rating FROM ratings GROUP BY item_id"""
RATING_STATS_BY_USER_SQL = _R + """
SELECT user_id, count(*) AS n_ratings, count(DISTINCT item_id) AS n_items,
       avg(rating) AS mean_rating, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id"""
USER_ACTIVITY_HISTOGRAM_SQL = _R + """
SELECT n_ratings, count(*) AS n_users
FROM (SELECT user_id, count(*) AS n_ratings FROM ratings GROUP BY user_id) GROUP BY n_ratings"""
ITEM_RATING_LEADERBOARD_SQL = _R + """
SELECT item_id, n_ratings, s / n_ratings AS mean_rating,
       CAST(row_number() OVER (ORDER BY CAST(s AS DECIMAL(38,0)) / n_ratings DESC,
                                        n_ratings DESC, item_id) AS INTEGER) AS rank
FROM (SELECT item_id, count(*) AS n_ratings, CAST(sum(rating) AS DOUBLE) AS s
      FROM ratings GROUP BY item_id HAVING count(*) >= 20)"""
DAILY_RATING_COUNTS_SQL = _R + """
SELECT CAST(rated_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, avg(rating) AS mean_rating
FROM ratings GROUP BY 1"""
LATEST_RATING_PER_USER_ITEM_SQL = _R + """
SELECT user_id, item_id,
       arg_max(rating, (rated_at, arrived_at, file_name, line_no)) AS rating,
       max(rated_at) AS rated_at, count(*) AS n_ratings
FROM ratings GROUP BY user_id, item_id"""
REPEAT_RATINGS_SQL = _R + """
SELECT user_id, item_id, count(*) AS n_ratings, min(rating) AS min_rating, max(rating) AS max_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id, item_id HAVING count(*) >= 2"""
RATING_ARRIVAL_DELAYS_SQL = _R + """
SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_ratings,
       count(*) FILTER (WHERE d > 86400) AS n_late, max(d) AS max_delay_seconds,
       avg(d) AS mean_delay_seconds
FROM (SELECT arrived_at, CAST(epoch(arrived_at) AS BIGINT) - CAST(epoch(rated_at) AS BIGINT) AS d
      FROM ratings) GROUP BY 1"""


# -- approximate profiles ------------------------------------------------------

def approx_distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct rating users (within 2%, exact when small)."""
    return approx_distinct(load_ratings(spark, data_dir), "user_id", "n_users_estimate")


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of ratings per user."""
    per_user = count_by_key(load_ratings(spark, data_dir), "user_id", "n_ratings")
    return approx_quantiles(per_user, "n_ratings", [0.5, 0.9, 0.99])


def approx_top_items(spark: SparkSession, data_dir: str, min_share: float = 0.01) -> DataFrame:
    """Items holding at least 1% of valid ratings, with their counts."""
    return heavy_hitters(load_ratings(spark, data_dir), "item_id", min_share,
                         "n_ratings_estimate")

HOURLY_RATINGS_SQL = _R + """
SELECT window_start, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating
FROM (SELECT *, to_timestamp(CAST(floor(epoch(rated_at) / 3600) * 3600 AS BIGINT)) AS window_start
      FROM ratings)
WHERE epoch(arrived_at) - epoch(window_start) <= 90000 GROUP BY window_start"""

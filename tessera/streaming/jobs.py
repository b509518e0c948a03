"""Streaming jobs over a data folder, run until the available input is
consumed, with their outputs and checkpoints in a fresh folder under the
session's checkpoint root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.fields import utc_day
from tessera.plans.landing import PURCHASE_COLUMNS, PURCHASES_CTE, RATING_COLUMNS, RATINGS_CTE
from tessera.session import scratch_path
from tessera.sources.landing import PURCHASES, RATINGS, USERS
from tessera.streaming.landing import (USER_PAYLOAD, LandingIngest, counts_by_item,
                                       current_users, daily_purchase_cells, first_seen,
                                       hour_rows, hourly_cells, table_glob)
from tessera.streaming.snapshots import latest_snapshot, read_batches

def _run(spark: SparkSession, ingest: LandingIngest) -> LandingIngest:
    ingest.start(spark).awaitTermination()
    return ingest


def rating_ingest(spark: SparkSession, source_path: str, out_dir: str | None = None,
                  max_files_per_trigger: int | None = None) -> LandingIngest:
    """Ingest rating lines from a folder (or glob) of landing Parquet files,
    with every rating maintainer attached."""
    return LandingIngest(RATINGS, source_path,
                         out_dir or scratch_path(spark, "stream-ratings"), RATING_COLUMNS,
                         max_files_per_trigger,
                         [counts_by_item(), hourly_cells(), first_seen()])


def stream_ingest_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed ratings table written by the streaming ingestion."""
    return _run(spark, rating_ingest(spark, table_glob(data_dir, RATINGS.table))).table(spark)


def stream_rating_counts_by_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-item rating counts after the whole stream."""
    ingest = _run(spark, rating_ingest(spark, table_glob(data_dir, RATINGS.table)))
    return latest_snapshot(spark, ingest.path("item_counts")).select(
        "item_id", F.col("n_ratings").cast("bigint").alias("n_ratings"))


def hourly_result(cells: DataFrame) -> DataFrame:
    return hour_rows(cells)


def stream_hourly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly on-time rating counts by the rating's own time: the rows each
    micro-batch emitted when their hour became final, plus, once the input
    is exhausted, the hours still open."""
    ingest = _run(spark, rating_ingest(spark, table_glob(data_dir, RATINGS.table)))
    return hourly_table(spark, ingest)


def hourly_table(spark: SparkSession, ingest: LandingIngest) -> DataFrame:
    """The last row emitted for every final hour, and the current rows of the others."""
    emitted = read_batches(spark, ingest.path("hourly_final"), keep_partitions=True)
    cells = latest_snapshot(spark, ingest.path("hour_cells"))
    if emitted is None:
        return hour_rows(cells)
    emitted = emitted.groupBy("window_start").agg(
        F.max(F.struct("batch", "n_ratings", "n_users", "mean_rating")).alias("last")).select(
        "window_start", "last.n_ratings", "last.n_users", "last.mean_rating")
    still_open = cells.join(emitted.select("window_start"), "window_start", "left_anti")
    return emitted.unionByName(hour_rows(still_open))


def stream_first_seen_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """New rating users per UTC day of their earliest rating."""
    ingest = _run(spark, rating_ingest(spark, table_glob(data_dir, RATINGS.table)))
    first = latest_snapshot(spark, ingest.path("first_seen"))
    return first.groupBy(utc_day("first_rated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("n_new_users"))


def purchase_ingest(spark: SparkSession, source_path: str, out_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> LandingIngest:
    """Ingest purchase lines, maintaining per-day purchase cells."""
    return LandingIngest(PURCHASES, source_path,
                         out_dir or scratch_path(spark, "stream-purchases"), PURCHASE_COLUMNS,
                         max_files_per_trigger, [daily_purchase_cells()])


def stream_daily_purchase_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchases, buyers and exact revenue per landing day."""
    ingest = _run(spark, purchase_ingest(spark, table_glob(data_dir, PURCHASES.table)))
    cells = latest_snapshot(spark, ingest.path("day_cells")).where("n > 0")
    return cells.groupBy("day").agg(F.sum("n").cast("bigint").alias("n_purchases"),
                                    F.count(F.lit(1)).alias("n_users"),
                                    F.sum("revenue").cast("decimal(18,2)").alias("revenue"))


def user_ingest(spark: SparkSession, source_path: str, out_dir: str | None = None,
                max_files_per_trigger: int | None = None) -> LandingIngest:
    """Ingest user lines, maintaining the current users table."""
    return LandingIngest(USERS, source_path,
                         out_dir or scratch_path(spark, "stream-users"),
                         ["file_name", "line_no", "user_id", "arrived_at", *USER_PAYLOAD],
                         max_files_per_trigger, [current_users()])


def stream_user_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current users table maintained from the user-line stream."""
    ingest = _run(spark, user_ingest(spark, table_glob(data_dir, USERS.table)))
    users = latest_snapshot(spark, ingest.path("users"))
    return users.select("user_id", "age", "gender", "occupation", "zip_code", "arrived_at")


def streamed_quarantine(spark: SparkSession, ingest: LandingIngest) -> DataFrame:
    return read_batches(spark, ingest.path("quarantine"))


# -- equivalent SQL (DuckDB): the final tables after the whole stream -------------
STREAM_HOURLY_RATINGS_SQL = f"""WITH {RATINGS_CTE},
hours AS (SELECT *, to_timestamp(CAST(floor(epoch(rated_at) / 3600) * 3600 AS BIGINT)) AS window_start
          FROM ratings)
SELECT window_start, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       avg(rating) AS mean_rating
FROM hours WHERE epoch(arrived_at) - epoch(window_start) <= 90000 GROUP BY window_start"""

STREAM_DAILY_PURCHASE_REVENUE_SQL = f"""WITH {PURCHASES_CTE}
SELECT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_purchases,
       count(DISTINCT "user") AS n_users, CAST(sum(price) AS DECIMAL(18,2)) AS revenue
FROM purchases GROUP BY 1"""

STREAM_FIRST_SEEN_USERS_SQL = f"""WITH {RATINGS_CTE}
SELECT CAST(first AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_new_users
FROM (SELECT user_id, min(rated_at) AS first FROM ratings GROUP BY user_id) GROUP BY 1"""

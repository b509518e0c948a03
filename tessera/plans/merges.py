"""Merging batches of landing lines into persistent current tables.

A table folder keeps, per merged batch, its typed lines, the quarantine of its
new invalid lines, and a snapshot of the current table. Of the copies of a line
the earliest arrival counts, also when it is merged after a later copy. So the
rows of the keys that a batch touches are worked out again from all their
lines, and the other rows are carried over: merging batch 2 into the result of
batch 1 equals one run over both. Everything is written under the batch id with
overwrite, so merging the same batch id again replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.merge import latest_per_key
from tessera.plans.landing import ITEM_COLUMNS, PARSERS, QUARANTINE_COLUMNS, USER_COLUMNS
from tessera.plans.ratings import latest_ratings
from tessera.sources.landing import ITEMS, LINE_KEY, RATINGS, USERS, LandingSource, collapse_copies
from tessera.streaming.snapshots import latest_snapshot, read_batches, write_batch

ARRIVAL_ORDER = ["arrived_at", "file_name", "line_no"]


def _earliest_copies(lines: DataFrame) -> DataFrame:
    """One typed row per line: the copy that arrived first."""
    rest = [c for c in lines.columns if c not in (*LINE_KEY, "arrived_at", "value")]
    first = F.min(F.struct("arrived_at", "value", *rest)).alias("first")
    return lines.groupBy(*LINE_KEY).agg(first).select(*LINE_KEY, "first.*")


def _merge(spark: SparkSession, source: LandingSource, lines: DataFrame, table_dir: str, batch_id: int,
           key: list[str], current: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge a batch into the table that `current` makes of all valid lines."""
    raw = lines.select("file_name", "line_no", "arrived_at", "value")
    write_batch(PARSERS[source.name](collapse_copies(raw)), f"{table_dir}/lines", batch_id)
    new = spark.read.parquet(f"{table_dir}/lines/batch={batch_id}")
    before = read_batches(spark, f"{table_dir}/lines", before=batch_id)
    table = f"{table_dir}/{source.name}"
    previous = latest_snapshot(spark, table, before=batch_id)

    invalid = new.where("not is_valid").join(before.select(*LINE_KEY), LINE_KEY, "left_anti")
    write_batch(invalid.select(*QUARANTINE_COLUMNS), f"{table_dir}/quarantine", batch_id)
    # A copy may differ from one merged before, so that line's old key is touched too.
    touched = new.select(*key).unionByName(before.join(new.select(*LINE_KEY), LINE_KEY, "left_semi").select(*key)).distinct()
    everything = before.unionByName(new)
    affected = everything.join(touched, key, "left_semi").select(*LINE_KEY).distinct()
    lines_now = _earliest_copies(everything.join(affected, LINE_KEY, "left_semi")).where("is_valid")
    merged = current(lines_now.join(touched, key, "left_semi"))
    if previous is not None:
        merged = merged.unionByName(previous.join(touched, key, "left_anti"))
    write_batch(merged, table, batch_id)
    return spark.read.parquet(f"{table}/batch={batch_id}")


def merge_user_lines(spark: SparkSession, lines: DataFrame, table_dir: str,
                     batch_id: int) -> DataFrame:
    """Merge a batch of user lines; returns the current users table."""
    return _merge(spark, USERS, lines, table_dir, batch_id, ["user_id"], lambda valid: latest_per_key(
        valid, ["user_id"], ARRIVAL_ORDER, ["age", "gender", "occupation", "zip_code"]).select(*USER_COLUMNS))


def user_versions(lines: DataFrame) -> DataFrame:
    """Every version of each user's profile, with the time from and to which it was in force.

    `lines` are valid user lines. Of a user's lines that arrived together only
    the last counts, and a line that repeats the profile before it starts no
    version. `valid_to` is null for the current version.
    """
    profile = ["age", "gender", "occupation", "zip_code"]
    last = latest_per_key(lines, ["user_id", "arrived_at"], ["file_name", "line_no"], profile)
    in_order = Window.partitionBy("user_id").orderBy("arrived_at")
    now = F.struct(*profile)
    starts = last.withColumn("before", F.lag(now).over(in_order)).where(F.col("before").isNull() | ~now.eqNullSafe(F.col("before")))
    return starts.select("user_id", F.col("arrived_at").alias("valid_from"), F.lead("arrived_at").over(in_order).alias("valid_to"), *profile)


def merge_user_history(spark: SparkSession, lines: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """Merge a batch of user lines; returns the history table, with replaced versions closed."""
    return _merge(spark, USERS, lines, table_dir, batch_id, ["user_id"], user_versions)


def merge_item_lines(spark: SparkSession, lines: DataFrame, table_dir: str,
                     batch_id: int) -> DataFrame:
    """Merge a batch of catalogue lines; returns the current items table."""
    return _merge(spark, ITEMS, lines, table_dir, batch_id, ["item_id"], lambda valid: latest_per_key(
        valid, ["item_id"], ARRIVAL_ORDER, ["title", "release_date", "release_year"]).select(*ITEM_COLUMNS))


def merge_rating_lines(spark: SparkSession, lines: DataFrame, table_dir: str,
                       batch_id: int) -> DataFrame:
    """Merge a batch of rating lines; returns each user's latest rating of
    each item with the pair's number of ratings."""
    return _merge(spark, RATINGS, lines, table_dir, batch_id, ["user_id", "item_id"], latest_ratings)


def merged_quarantine(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """Invalid lines of every merged batch."""
    return read_batches(spark, f"{table_dir}/quarantine")

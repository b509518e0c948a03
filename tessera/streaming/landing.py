"""Streaming ingestion of landing lines and tables maintained from it.

`ingest` starts a Structured Streaming query over a folder of landing files
(Parquet with file_name, line_no, arrived_at, value) read in arrival order.
Each micro-batch:

1. collapses copies of a line inside the batch to the earliest arrival;
2. drops lines of which an earlier copy has been seen, by a join with the
   registry of seen lines (a copy arriving days later adds nothing);
3. parses the remaining lines with the source's rules and writes the typed
   rows, the quarantine and the new registry entries under `batch=<id>`;
4. hands the changes to the maintainers, which merge them into their tables.

The earliest copy of a line counts, in whatever order files are processed. A
copy that turns out to be earlier than the one seen so far replaces it: the
changes then hold the new row with sign 1 and the old one with sign -1.

Progress lives in the query's checkpoint and every write is keyed by the
batch id, so a stop and restart at any point loses and repeats nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.fields import utc_day, utc_hour_start
from tessera.operators.merge import latest_per_key
from tessera.plans.landing import PARSERS, QUARANTINE_COLUMNS, RATING_COLUMNS
from tessera.sources.landing import LINE_KEY, LandingSource, collapse_copies
from tessera.streaming.snapshots import latest_snapshot, merge_snapshot, read_batches, write_batch

LINE_SCHEMA = "file_name string, line_no bigint, arrived_at timestamp, value string"

Maintainer = Callable[[SparkSession, DataFrame, int, str], None]

# Buckets of the seen-line registry: a micro-batch reads only its own files'
# buckets of the history.
REGISTRY_BUCKETS = 64


def registry_bucket(file_name: str) -> F.Column:
    return F.pmod(F.xxhash64(F.col(file_name)), F.lit(REGISTRY_BUCKETS)).cast("int")


def table_glob(data_dir: str, table: str) -> str:
    """A glob naming exactly one Parquet table file or folder, usable as a
    file-stream source."""
    return f"{data_dir.rstrip('/')}/{{{table}.parquet}}"


@dataclass
class LandingIngest:
    """Paths and settings of one streaming ingestion."""
    source: LandingSource
    source_path: str
    out_dir: str
    columns: list[str]
    max_files_per_trigger: int | None = None
    maintainers: list[Maintainer] = field(default_factory=list)

    @property
    def checkpoint(self) -> str:
        return f"{self.out_dir}/_checkpoint"

    def path(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = collapse_copies(batch).withColumn("bucket", registry_bucket("file_name"))
        # Copies of a line share its file_name, so only the registry buckets
        # of this batch's files can hold them; the others are never read.
        buckets = [r.bucket for r in lines.select("bucket").distinct().collect()]
        seen = read_batches(spark, self.path("seen_lines"), before=batch_id, keep_partitions=True)
        if seen is not None and buckets:
            first = seen.filter(F.col("bucket").isin(buckets)).groupBy(*LINE_KEY, "bucket").agg(F.min("arrived_at").alias("seen_at"))
            lines = lines.join(first, [*LINE_KEY, "bucket"], "left").where("seen_at is null or arrived_at < seen_at")
        else:
            lines = lines.withColumn("seen_at", F.lit(None).cast("timestamp"))
        parsed = PARSERS[self.source.name](lines).persist()
        try:
            (parsed.select(*LINE_KEY, "arrived_at", "bucket").write.mode("overwrite").partitionBy("bucket")
             .parquet(f"{self.path('seen_lines')}/batch={batch_id}"))
            valid, replaced = parsed.filter("is_valid"), parsed.filter("seen_at is not null")
            write_batch(replaced.select(*LINE_KEY, F.col("seen_at").alias("arrived_at")), self.path("replaced"), batch_id)
            write_batch(valid.select(*self.columns), self.path("table"), batch_id)
            write_batch(parsed.filter("not is_valid and seen_at is null").select(*QUARANTINE_COLUMNS),
                        self.path("quarantine"), batch_id)
            changes = valid.withColumn("sign", F.lit(1)).unionByName(
                valid.filter("seen_at is not null").withColumn("arrived_at", F.col("seen_at")).withColumn("sign", F.lit(-1)))
            for maintain in self.maintainers:
                maintain(spark, changes, batch_id, self.out_dir)
        finally:
            parsed.unpersist()

    def start(self, spark: SparkSession, available_now: bool = True) -> StreamingQuery:
        reader = spark.readStream.schema(LINE_SCHEMA)
        if self.max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", self.max_files_per_trigger)
        stream = reader.parquet(self.source_path)
        writer = (stream.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def table(self, spark: SparkSession) -> DataFrame:
        """The typed rows of all valid lines, each from its earliest copy."""
        return standing_rows(spark, self.out_dir, "table")

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, self.path("quarantine"))


def standing_rows(spark: SparkSession, out_dir: str, name: str, before: int | None = None) -> DataFrame:
    """Rows of all batches (below `before`), but for those whose line has an earlier copy by now."""
    rows = read_batches(spark, f"{out_dir}/{name}", before)
    return rows.join(read_batches(spark, f"{out_dir}/replaced", before), [*LINE_KEY, "arrived_at"], "left_anti").select(*rows.columns)


# -- maintainers ---------------------------------------------------------------

def counts_by_item() -> Maintainer:
    """Running rating counts per item."""
    def maintain(spark: SparkSession, changes: DataFrame, batch_id: int, out_dir: str) -> None:
        new = changes.groupBy("item_id").agg(F.sum("sign").alias("n_ratings"))
        merge_snapshot(spark, new, "item_id", lambda d: d.groupBy("item_id").agg(F.sum("n_ratings").alias("n_ratings")),
                       f"{out_dir}/item_counts", batch_id)
    return maintain


LATE_AFTER_SECONDS = 25 * 3600


def hourly_cells(late_after_seconds: int = LATE_AFTER_SECONDS) -> Maintainer:
    """Per (hour, user) counts of on-time ratings, late ratings aside, and
    the rows of hours that can no longer change.

    A rating is late when it arrived more than `late_after_seconds` after
    the start of its hour; that depends only on its own times. Once the
    latest arrival seen passes an hour's start plus `late_after_seconds`,
    the hour's row is emitted: any rating that arrives from then on is late.
    A rating that arrived in time but is processed after that, because its
    file was read out of order, makes its batch emit a corrected row. The
    row of the highest batch holds.
    """
    def maintain(spark: SparkSession, changes: DataFrame, batch_id: int, out_dir: str) -> None:
        hour = changes.withColumn("window_start", utc_hour_start("rated_at"))
        late = F.col("arrived_at") > F.col("window_start") + F.make_dt_interval(secs=F.lit(late_after_seconds))
        write_batch(hour.filter(late & (F.col("sign") > 0)).select(*RATING_COLUMNS, "window_start"),
                    f"{out_dir}/late", batch_id)
        cells = (hour.filter(~late).groupBy("window_start", "user_id")
                 .agg(F.sum("sign").alias("n"), F.sum(F.col("rating").cast("bigint") * F.col("sign")).alias("s")))
        path = f"{out_dir}/hour_cells"
        merge_snapshot(spark, cells, "window_start", lambda d: d.groupBy("window_start", "user_id").agg(
            F.sum("n").alias("n"), F.sum("s").alias("s")), path, batch_id)
        # Latest arrival seen so far, kept as a one-row snapshot.
        mark_path = f"{out_dir}/arrival_mark"
        prev_mark = latest_snapshot(spark, mark_path, before=batch_id)
        marks = changes.agg(F.max("arrived_at").alias("mark"))
        if prev_mark is not None:
            marks = marks.unionByName(prev_mark).agg(F.max("mark").alias("mark"))
        write_batch(marks, mark_path, batch_id)
        # This batch's own snapshots, so a replayed batch emits what it
        # emitted the first time, whatever later batches have written.
        old = None if prev_mark is None else prev_mark.first()["mark"]
        new = spark.read.parquet(f"{mark_path}/batch={batch_id}").first()["mark"]
        if new is None:
            return
        closes = F.col("window_start") + F.make_dt_interval(secs=F.lit(late_after_seconds))
        touched = cells.select("window_start", F.lit(True).alias("touched")).distinct()
        due = F.lit(old is None) | F.coalesce(F.col("touched"), closes >= F.lit(old))
        cells_now = latest_snapshot(spark, path, before=batch_id + 1).filter(closes < F.lit(new))
        done = cells_now.join(touched, "window_start", "left").filter(due)
        write_batch(hour_rows(done), f"{out_dir}/hourly_final", batch_id)
    return maintain


def hour_rows(cells: DataFrame) -> DataFrame:
    """(window_start, n_ratings, n_users, mean_rating) from (hour, user) cells."""
    return cells.groupBy("window_start").agg(
        F.sum("n").cast("bigint").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"))


def first_seen() -> Maintainer:
    """Each user's earliest rating time so far; late lines can move it."""
    def maintain(spark: SparkSession, changes: DataFrame, batch_id: int, out_dir: str) -> None:
        new = changes.groupBy("user_id").agg(F.min("rated_at").alias("first_rated_at"))
        merge_snapshot(spark, new, "user_id", lambda d: d.groupBy("user_id").agg(F.min("first_rated_at").alias("first_rated_at")),
                       f"{out_dir}/first_seen", batch_id)
    return maintain


def daily_purchase_cells() -> Maintainer:
    """Per (landing day, buyer) purchases and exact revenue; a cell whose purchases all moved to an earlier day has none."""
    def maintain(spark: SparkSession, changes: DataFrame, batch_id: int, out_dir: str) -> None:
        new = changes.groupBy(utc_day("arrived_at").alias("day"), "user").agg(
            F.sum("sign").alias("n"), F.sum(F.col("price") * F.col("sign")).cast("decimal(38,2)").alias("revenue"))
        merge_snapshot(spark, new, "day", lambda d: d.groupBy("day", "user").agg(
            F.sum("n").alias("n"), F.sum("revenue").cast("decimal(38,2)").alias("revenue")), f"{out_dir}/day_cells", batch_id)
    return maintain


USER_ORDER = ["arrived_at", "file_name", "line_no"]
USER_PAYLOAD = ["age", "gender", "occupation", "zip_code"]


def current_users() -> Maintainer:
    """The current users table: a batch's line replaces a stored row only
    when it is later by (arrived_at, file_name, line_no)."""
    cols = ["user_id", *USER_ORDER, *USER_PAYLOAD]

    def maintain(spark: SparkSession, changes: DataFrame, batch_id: int, out_dir: str) -> None:
        new = changes.filter("sign > 0").select(*cols)
        moved = changes.filter("sign < 0").select("user_id").distinct()
        restated = None if moved.isEmpty() else moved
        if restated is not None:
            # A line may have been a user's last one only as long as its earlier copy was unknown.
            new = new.unionByName(standing_rows(spark, out_dir, "table", batch_id + 1).join(moved, "user_id", "left_semi").select(*cols))
        merge_snapshot(spark, new, "user_id", lambda d: latest_per_key(d, ["user_id"], USER_ORDER, USER_PAYLOAD),
                       f"{out_dir}/users", batch_id, restated)
    return maintain

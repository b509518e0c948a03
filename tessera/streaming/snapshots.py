"""Per-micro-batch outputs that make streaming sinks exactly-once.

Every micro-batch writes its rows under `<table>/batch=<id>` with overwrite.
If a batch is run again after a failure, Spark gives it the same id, so it
replaces its own folder instead of adding rows twice. A batch counts as
written once its folder holds Spark's success marker.

Tables that are maintained (counts, current rows) are snapshots: each batch
writes the state that follows from the latest earlier one. A large state is
cut into buckets by key. A batch then rewrites only the buckets it touches, and
each bucket is read from the last batch that wrote it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_existing


def write_batch(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Write (or rewrite) one batch's rows."""
    df.write.mode("overwrite").parquet(f"{table_path}/batch={batch_id}")


def read_batches(spark: SparkSession, table_path: str, before: int | None = None,
                 keep_partitions: bool = False) -> DataFrame | None:
    """All rows written by batches (those before `before`), or None.

    Filters on the batch column, and on any partition column inside the
    batch folders, prune folders before any file is read.
    """
    df = read_existing(spark.read.option("basePath", table_path), f"{table_path}/batch=*")
    if df is None:
        return None
    if before is not None:
        df = df.filter(F.col("batch") < before)
    return df if keep_partitions else df.drop("batch")


def _written(spark: SparkSession, table_path: str, inside: str = "") -> list[tuple[int, int]]:
    """(batch, bucket) of the folders or files `batch=*<inside>`, in whatever store they lie; -1 where no bucket is named."""
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{table_path}/batch=*{inside}")
    found = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern) or []
    names = (re.search(r"/batch=(\d+)(?:/bucket=(\d+))?(?:/_SUCCESS)?$", status.getPath().toString()) for status in found)
    return [(int(name[1]), int(name[2] or -1)) for name in names if name]


def latest_snapshot(spark: SparkSession, table_path: str, before: int | None = None,
                    buckets: list[int] | None = None) -> DataFrame | None:
    """The state after the highest batch (below `before`), or None before the first.

    `buckets` reads only these of a bucketed state.
    """
    def earlier(inside: str = "") -> list[tuple[int, int]]:
        return [found for found in _written(spark, table_path, inside) if before is None or found[0] < before]

    # Without any marker, the session may not write them: then every folder counts.
    written = earlier("/_SUCCESS") or earlier()
    if not written:
        return None
    last = max(written)[0]
    latest = {bucket: batch for batch, bucket in sorted(earlier("/bucket=*")) if batch <= last}
    if not latest:
        return spark.read.parquet(f"{table_path}/batch={last}")
    folders = {bucket: f"{table_path}/batch={batch}/bucket={bucket}" for bucket, batch in latest.items()}
    chosen = [folder for bucket, folder in folders.items() if buckets is None or bucket in buckets]
    return spark.read.parquet(*chosen) if chosen else spark.read.parquet(min(folders.values())).limit(0)


# A task writes rows to up to so many partition folders as they come; for more, Spark sorts its rows first.
OPEN_FOLDERS = 16


@contextmanager
def _unsorted_writes(spark: SparkSession) -> Iterator[None]:
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, OPEN_FOLDERS)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def publish(df: DataFrame, table_path: str, *partition_columns: str) -> DataFrame:
    """Write a table as a new version and return it as written.

    `latest_snapshot` gives readers the old version until the new one is
    complete, and a version left half-written by a failure is never read.
    A task's memory doesn't grow with its rows: they aren't sorted by folder.
    """
    spark = df.sparkSession
    version = 1 + max((batch for batch, _ in _written(spark, table_path)), default=-1)
    path = f"{table_path}/batch={version}"
    with _unsorted_writes(spark):
        df.write.partitionBy(*partition_columns).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


STATE_BUCKETS = 16


def merge_snapshot(spark: SparkSession, new: DataFrame, key: str, merge: Callable[[DataFrame], DataFrame],
                   table_path: str, batch_id: int, restated: DataFrame | None = None) -> None:
    """Write merge(previous rows + new rows) for the buckets of keys that the new rows touch.

    The previous rows of `restated` keys are left out: the new rows hold all there is on them.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(STATE_BUCKETS)).cast("int")
    touched = [r[0] for r in new.select(bucket).distinct().collect()]
    if not touched:
        if latest_snapshot(spark, table_path, before=batch_id) is None:
            write_batch(merge(new), table_path, batch_id)
        return
    previous = latest_snapshot(spark, table_path, before=batch_id, buckets=touched)
    if previous is not None and restated is not None:
        previous = previous.join(restated, key, "left_anti")
    combined = new if previous is None else previous.unionByName(new)
    merge(combined).withColumn("bucket", bucket).repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(
        f"{table_path}/batch={batch_id}")

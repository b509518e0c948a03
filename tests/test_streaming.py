"""Streaming ingestion: restart from the checkpoint, replay of a batch, and
final tables equal to the batch jobs over the same lines.

The tests split a landing table into one file per arrival day, written in
arrival order, and feed the files to the stream a few at a time.
"""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.fields import utc_day, utc_hour_start
from tessera.plans import landing
from tessera.sources.landing import read_table
from tessera.streaming import jobs
from tessera.streaming.landing import LATE_AFTER_SECONDS
from tessera.streaming.snapshots import latest_snapshot
from tests.compare import assert_same_rows, check_against_sql


def _split_by_day(spark, data_dir, table, out_dir):
    """Write the table as day files whose modification times follow arrival."""
    lines = read_table(spark, data_dir, table)
    parts = os.path.join(out_dir, "parts")
    (lines.withColumn("day", utc_day("arrived_at").cast("string")).repartition("day")
     .write.partitionBy("day").parquet(parts))
    files = []
    for i, day_dir in enumerate(sorted(d for d in os.listdir(parts) if d.startswith("day="))):
        for name in sorted(os.listdir(os.path.join(parts, day_dir))):
            if name.endswith(".parquet"):
                target = os.path.join(out_dir, f"day-{i:05d}-{len(files)}.parquet")
                os.link(os.path.join(parts, day_dir, name), target)
                os.utime(target, (1_000_000 + i, 1_000_000 + i))
                files.append(target)
    return files


def _rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def rating_stream(spark, sf001, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("ratings"))
    staged = os.path.join(base, "staged")
    os.makedirs(staged)
    files = _split_by_day(spark, sf001, "rating_lines", staged)
    source = os.path.join(base, "landing")
    os.makedirs(source)
    half = len(files) // 2
    for f in files[:half]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    out = os.path.join(base, "out")
    ingest = jobs.rating_ingest(spark, source, out_dir=out, max_files_per_trigger=120)
    ingest.start(spark).awaitTermination()
    first_batches = ingest.table(spark).count()
    for f in files[half:]:
        os.link(f, os.path.join(source, os.path.basename(f)))
    # A fresh query object on the same checkpoint resumes where the first stopped.
    resumed = jobs.rating_ingest(spark, source, out_dir=out, max_files_per_trigger=120)
    resumed.start(spark).awaitTermination()
    assert 0 < first_batches < resumed.table(spark).count()
    resumed.files = files
    return resumed


def test_stream_table_equals_batch_load(spark, sf001, rating_stream):
    assert_same_rows(_rows(rating_stream.table(spark).select(*landing.RATING_COLUMNS)),
                     _rows(landing.load_ratings(spark, sf001)))
    assert_same_rows(_rows(rating_stream.quarantine(spark).select(*landing.QUARANTINE_COLUMNS)),
                     _rows(landing.rating_quarantine(spark, sf001)))


def test_replayed_batch_changes_nothing(spark, sf001, rating_stream):
    before = rating_stream.table(spark).count()
    # Spark replays a batch id with the same input; the batch rewrites its
    # own folders.
    first = spark.read.parquet(*rating_stream.files[:120])
    rating_stream.process_batch(first, 0)
    assert rating_stream.table(spark).count() == before


def test_stream_counts_by_item(spark, sf001, rating_stream):
    counts = latest_snapshot(spark, rating_stream.path("item_counts"))
    want = landing.load_ratings(spark, sf001).groupBy("item_id").count()
    assert_same_rows(_rows(counts.select("item_id", "n_ratings")), _rows(want))


def test_stream_hourly_and_late(spark, sf001, rating_stream):
    ratings = landing.load_ratings(spark, sf001).withColumn("window_start", utc_hour_start("rated_at"))
    late = (F.unix_seconds("arrived_at") - F.unix_seconds("window_start")) > LATE_AFTER_SECONDS
    want = (ratings.filter(~late).groupBy("window_start")
            .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("u"),
                 F.avg("rating").alias("m")))
    got = jobs.hourly_result(latest_snapshot(spark, rating_stream.path("hour_cells")))
    assert_same_rows(_rows(got), _rows(want))
    n_late = spark.read.option("basePath", rating_stream.path("late")).parquet(
        rating_stream.path("late") + "/batch=*").count()
    assert n_late == ratings.filter(late).count()


def test_stream_first_seen(spark, sf001, rating_stream):
    first = latest_snapshot(spark, rating_stream.path("first_seen"))
    want = landing.load_ratings(spark, sf001).groupBy("user_id").agg(F.min("rated_at"))
    assert_same_rows(_rows(first.select("user_id", "first_rated_at")), _rows(want))


def test_stream_user_upserts_equal_batch(spark, sf001, tmp_path):
    staged = str(tmp_path / "staged")
    os.makedirs(staged)
    files = _split_by_day(spark, sf001, "user_lines", staged)
    source = str(tmp_path / "landing")
    os.makedirs(source)
    for f in files:
        os.link(f, os.path.join(source, os.path.basename(f)))
    ingest = jobs.user_ingest(spark, source, out_dir=str(tmp_path / "out"),
                              max_files_per_trigger=100)
    ingest.start(spark).awaitTermination()
    users = latest_snapshot(spark, ingest.path("users")).select(*landing.USER_COLUMNS)
    assert_same_rows(_rows(users), _rows(landing.upsert_users(spark, sf001)))


def test_stream_daily_purchase_revenue(spark, sf001, tmp_path):
    staged = str(tmp_path / "staged")
    os.makedirs(staged)
    files = _split_by_day(spark, sf001, "purchase_lines", staged)
    source = str(tmp_path / "landing")
    os.makedirs(source)
    for f in files:
        os.link(f, os.path.join(source, os.path.basename(f)))
    ingest = jobs.purchase_ingest(spark, source, out_dir=str(tmp_path / "out"),
                                  max_files_per_trigger=150)
    ingest.start(spark).awaitTermination()
    cells = latest_snapshot(spark, ingest.path("day_cells"))
    got = cells.groupBy("day").agg(F.sum("n"), F.count(F.lit(1)), F.sum("revenue"))
    p = landing.load_purchases(spark, sf001)
    want = p.groupBy(utc_day("arrived_at").alias("day")).agg(
        F.count(F.lit(1)), F.count_distinct("user"), F.sum("price"))
    assert_same_rows(_rows(got), _rows(want))


@pytest.mark.parametrize("job,sql", [
    (jobs.stream_ingest_ratings, landing.LOAD_RATINGS_SQL),
    (jobs.stream_hourly_ratings, jobs.STREAM_HOURLY_RATINGS_SQL),
    (jobs.stream_daily_purchase_revenue, jobs.STREAM_DAILY_PURCHASE_REVENUE_SQL),
    (jobs.stream_first_seen_users, jobs.STREAM_FIRST_SEEN_USERS_SQL),
    (jobs.stream_user_upserts, landing.UPSERT_USERS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
def test_stream_jobs_match_sql(spark, odd, job, sql):
    check_against_sql(job(spark, odd), sql, odd)


def test_final_hours_are_emitted_once(spark, sf001, rating_stream):
    emitted = spark.read.option("basePath", rating_stream.path("hourly_final")).parquet(
        rating_stream.path("hourly_final") + "/batch=*")
    # No hour is emitted twice, and every emitted row equals its final value.
    assert emitted.count() == emitted.select("window_start").distinct().count() > 0
    final = jobs.hourly_result(latest_snapshot(spark, rating_stream.path("hour_cells")))
    joined = emitted.join(final, "window_start").select(
        emitted["n_ratings"] == final["n_ratings"], emitted["n_users"] == final["n_users"])
    assert all(a and b for a, b in joined.collect())


def test_rating_processed_after_its_hour_was_emitted_corrects_the_row(spark, tmp_path):
    hour = datetime.datetime(2025, 3, 1, 10)
    def lines(*rows):
        # Made-up lines: user, and when the line arrived after the start of the hour or of a later one.
        return spark.createDataFrame([("f.txt", n, hour + datetime.timedelta(seconds=late), f"{user}\t5\t4\t{int(rated.timestamp())}")
                                      for n, user, late, rated in rows], "file_name string, line_no long, arrived_at timestamp, value string")
    rated = datetime.datetime(2025, 3, 1, 10, 30, tzinfo=datetime.timezone.utc)
    ingest = jobs.rating_ingest(spark, "unused", out_dir=str(tmp_path))
    ingest.process_batch(lines((1, 7, 3600, rated), (2, 8, 90 * 3600, rated + datetime.timedelta(hours=90))), 0)
    first = {r.window_start: r.n_ratings for r in jobs.hourly_table(spark, ingest).collect()}
    ingest.process_batch(lines((3, 9, 25 * 3600, rated), (4, 10, 25 * 3600 + 0.5, rated)), 1)
    second = {r.window_start: r.n_ratings for r in jobs.hourly_table(spark, ingest).collect()}
    assert (first[hour], second[hour]) == (1, 2)


HOUR = datetime.datetime(2025, 3, 1, 10)


def _lines(spark, *rows):
    """Made-up lines: (line number, hours after HOUR that the copy arrived, value)."""
    return spark.createDataFrame([("f.txt", n, HOUR + datetime.timedelta(hours=late), value) for n, late, value in rows],
                                 "file_name string, line_no long, arrived_at timestamp, value string")


def _rating(user, item=5):
    return f"{user}\t{item}\t4\t{int(HOUR.replace(tzinfo=datetime.timezone.utc).timestamp()) + 60}"


def test_earlier_copy_processed_later_counts(spark, tmp_path):
    # The late copy of line 1 comes first, its on-time copy in the next batch, an even later one in the last.
    batches = [_lines(spark, (1, 90, _rating(7)), (2, 1, _rating(8))), _lines(spark, (1, 2, _rating(7))), _lines(spark, (1, 95, _rating(7)))]
    ingest = jobs.rating_ingest(spark, "unused", out_dir=str(tmp_path))
    for batch_id, lines in enumerate(batches):
        ingest.process_batch(lines, batch_id)
    ingest.process_batch(batches[2], 2)
    assert [(r.window_start, r.n_ratings, r.n_users) for r in jobs.hourly_table(spark, ingest).collect()] == [(HOUR, 2, 2)]
    assert sorted((r.line_no, r.arrived_at) for r in ingest.table(spark).collect()) == [
        (1, HOUR + datetime.timedelta(hours=2)), (2, HOUR + datetime.timedelta(hours=1))]
    assert [tuple(r) for r in latest_snapshot(spark, ingest.path("item_counts")).select("item_id", "n_ratings").collect()] == [("5", 2)]


def test_earlier_copy_gives_way_to_a_users_later_line(spark, tmp_path):
    ingest = jobs.user_ingest(spark, "unused", out_dir=str(tmp_path))
    # Line 1 seems to be the last one until its first copy turns up.
    ingest.process_batch(_lines(spark, (1, 50, "u|20|M|writer|123"), (2, 30, "u|30|M|writer|123"), (3, 1, "v|40|F|artist|9")), 0)
    ingest.process_batch(_lines(spark, (1, 2, "u|20|M|writer|123")), 1)
    users = latest_snapshot(spark, ingest.path("users"))
    assert {r.user_id: r.age for r in users.collect()} == {"u": 30, "v": 40}


def test_purchase_moves_to_the_day_of_its_first_copy(spark, tmp_path):
    ingest = jobs.purchase_ingest(spark, "unused", out_dir=str(tmp_path))
    ingest.process_batch(_lines(spark, (1, 40, "ann,pen,1.50")), 0)
    ingest.process_batch(_lines(spark, (1, 2, "ann,pen,1.50")), 1)
    cells = latest_snapshot(spark, ingest.path("day_cells")).where("n > 0").collect()
    assert [(r.day, r.n, float(r.revenue)) for r in cells] == [(HOUR.date(), 1, 1.5)]


def test_only_late_ratings_give_no_hours(spark, tmp_path):
    ingest = jobs.rating_ingest(spark, "unused", out_dir=str(tmp_path))
    ingest.process_batch(_lines(spark, (1, 90, _rating(7))), 0)
    assert jobs.hourly_table(spark, ingest).collect() == []


def test_batch_rewrites_only_its_own_buckets(spark, tmp_path):
    ingest = jobs.rating_ingest(spark, "unused", out_dir=str(tmp_path))
    ingest.process_batch(_lines(spark, *((n, 1, _rating(n, item=n)) for n in range(200))), 0)
    ingest.process_batch(_lines(spark, (500, 2, _rating(500, item=3))), 1)
    first, second = (len([b for b in os.listdir(tmp_path / "item_counts" / f"batch={k}") if b.startswith("bucket=")]) for k in (0, 1))
    assert (first, second) == (16, 1)
    counts = {r.item_id: r.n_ratings for r in latest_snapshot(spark, ingest.path("item_counts")).collect()}
    assert counts == {str(n): 2 if n == 3 else 1 for n in range(200)}


def test_unreadable_history_raises(spark, tmp_path):
    assert latest_snapshot(spark, str(tmp_path / "none")) is None
    os.makedirs(tmp_path / "table" / "batch=0")
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        latest_snapshot(spark, str(tmp_path / "table"))

"""Merging batches into persistent current tables: two batches merged one
after the other equal one run over both, and replays change nothing."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.plans import landing, merges, ratings
from tessera.sources.landing import read_table
from tests.compare import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def _halves(spark, data_dir, table):
    lines = read_table(spark, data_dir, table)
    cut = lines.agg(F.percentile_approx("arrived_at", 0.5)).first()[0]
    return lines, lines.filter(F.col("arrived_at") <= cut), lines.filter(F.col("arrived_at") > cut)


@pytest.mark.parametrize("table,merge,batch_job", [
    ("user_lines", merges.merge_user_lines, landing.upsert_users),
    ("item_lines", merges.merge_item_lines, landing.upsert_items),
    ("rating_lines", merges.merge_rating_lines, ratings.latest_rating_per_user_item),
])
def test_two_merges_equal_one_run(spark, sf0001, tmp_dir, table, merge, batch_job):
    _, first, second = _halves(spark, sf0001, table)
    merge(spark, first, tmp_dir, 0)
    merged = _rows(merge(spark, second, tmp_dir, 1))
    assert_same_rows(merged, _rows(batch_job(spark, sf0001)))
    # Replaying batch 1 under its own id, or the whole input as a new batch,
    # changes nothing.
    again = merge(spark, second, tmp_dir, 1)
    assert_same_rows(_rows(again), merged)
    everything = read_table(spark, sf0001, table)
    replay = merge(spark, everything, tmp_dir, 2)
    assert_same_rows(_rows(replay), merged)
    quarantine = merges.merged_quarantine(spark, tmp_dir)
    assert quarantine is not None


@pytest.mark.parametrize("table,merge,batch_job", [
    ("user_lines", merges.merge_user_lines, landing.upsert_users),
    ("item_lines", merges.merge_item_lines, landing.upsert_items),
    ("rating_lines", merges.merge_rating_lines, ratings.latest_rating_per_user_item),
])
def test_earlier_half_merged_last_equals_one_run(spark, sf0001, tmp_dir, table, merge, batch_job):
    _, first, second = _halves(spark, sf0001, table)
    merge(spark, second, tmp_dir, 0)
    assert_same_rows(_rows(merge(spark, first, tmp_dir, 1)), _rows(batch_job(spark, sf0001)))


def test_earlier_copy_of_a_merged_line_gives_way_to_a_newer_profile(spark, tmp_dir):
    # Made-up profile lines: the first file is delivered again with an earlier arrival.
    def lines(*rows):
        return spark.createDataFrame(rows, "file_name string, line_no long, arrived_at string, value string").withColumn(
            "arrived_at", F.col("arrived_at").cast("timestamp"))
    old, new = "u1|20|F|artist|11111", "u1|30|F|doctor|22222"
    merges.merge_user_lines(spark, lines(("a", 1, "2024-01-03", old), ("b", 1, "2024-01-02", new)), tmp_dir, 0)
    users = merges.merge_user_lines(spark, lines(("a", 1, "2024-01-01", old)), tmp_dir, 1)
    assert [(r.user_id, r.age) for r in users.collect()] == [("u1", 30)]

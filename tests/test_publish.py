"""Written tables: read back whole, versions committed as a whole, and the jobs built on them."""

from __future__ import annotations

import datetime
import os
import time
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tessera.plans import landing, merges, publish, purchases, topics
from tessera.sources.landing import USERS, read_lines, read_text_lines
from tessera.streaming.snapshots import latest_snapshot
from tests.compare import assert_same_rows


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_rows_are_written_to_their_folders_as_they_come(spark, tmp_dir):
    table = f"{tmp_dir}/table"

    def run(batches):
        for batch in batches:
            if batch["id"].iloc[-1] == 99_999:
                # The last rows come once a file of earlier ones is there, or after ten seconds.
                end = time.monotonic() + 10
                while not (begun := any(f.endswith(".parquet") for _, _, files in os.walk(table) for f in files)) and time.monotonic() < end:
                    time.sleep(0.05)
                batch["begun"] = begun
            yield batch
    rows = spark.range(0, 100_000, 1, 1).select("id", F.lit(False).alias("begun"), (F.col("id") % 2 == 0).alias("even"))
    written = publish.publish(rows.mapInPandas(run, rows.schema), table, "even")
    assert written.count() == 100_000 and written.where("even").count() == 50_000
    assert written.where("id = 99999").first()["begun"]


def test_half_written_version_is_ignored_and_replaced(spark, tmp_dir):
    table = f"{tmp_dir}/report"
    publish.publish(spark.range(1), table)
    # What a failed run leaves: rows, but no success marker.
    spark.range(5).write.parquet(f"{table}/batch=1")
    os.remove(f"{table}/batch=1/_SUCCESS")
    assert latest_snapshot(spark, table).count() == 1
    publish.publish(spark.range(2), table)
    assert latest_snapshot(spark, table).count() == 2


def test_report_history(spark, sf0001):
    bought = landing.load_purchases(spark, sf0001).collect()
    history = publish.purchase_report_history(spark, sf0001).orderBy("day").collect()
    assert [r.day for r in history] == sorted({p.arrived_at.date() for p in bought})
    for row in history:
        so_far = [p for p in bought if p.arrived_at.date() <= row.day]
        counts = Counter(p["product"] for p in so_far)
        top = min(counts, key=lambda p: (-counts[p], p))
        assert tuple(row)[1:] == (len(so_far), len({p.user for p in so_far}), pytest.approx(float(sum(p.price for p in so_far))), top, counts[top])
    assert _rows(purchases.purchase_report(spark, sf0001)) == [tuple(history[-1])[1:]]


def test_rules_equal_counted_sets(spark, sf0001):
    baskets = defaultdict(set)
    for p in landing.load_purchases(spark, sf0001).where("price > 0").collect():
        baskets[p.user].add(p["product"])
    total, sizes, expected = len(baskets), Counter(), set()
    for basket in baskets.values():
        for size in range(1, 5):
            sizes.update(map(frozenset, combinations(sorted(basket), size)))
    frequent = {s: n for s, n in sizes.items() if 10 * n >= total}
    for s, n in frequent.items():
        if len(s) > 1:
            for product in s:
                confidence = n / frequent[s - {product}]
                expected.add((tuple(sorted(s - {product})), product, n, round(confidence, 9), round(confidence / (frequent[frozenset([product])] / total), 9)))
    got = {(tuple(r.given), r["product"], r.n_users, round(r.confidence, 9), round(r.lift, 9)) for r in purchases.products_bought_together(spark, sf0001).collect()}
    assert {r for r in got if len(r[0]) < 4} == expected


def test_history_of_profiles(spark, tmp_dir):
    start = datetime.datetime(2025, 3, 1)

    def lines(*rows):
        # Made-up profile lines: line number, day of arrival, age and occupation of user u.
        return spark.createDataFrame([("f", n, start + datetime.timedelta(days=day), f"u|{age}|M|{job}|123") for n, day, age, job in rows],
                                     "file_name string, line_no long, arrived_at timestamp, value string")
    first = [(1, 0, 20, "writer"), (2, 1, 20, "writer"), (3, 2, 20, "artist"), (4, 2, 21, "artist")]
    second = [(5, 3, "", "artist"), (6, 4, "", "artist"), (7, 5, 20, "writer")]
    merges.merge_user_history(spark, lines(*first), f"{tmp_dir}/a", 1)
    for _ in range(2):
        merged = merges.merge_user_history(spark, lines(*second), f"{tmp_dir}/a", 2)
    versions = [((r.valid_from - start).days, r.valid_to and (r.valid_to - start).days, r.age, r.occupation) for r in merged.orderBy("valid_from").collect()]
    assert versions == [(0, 2, 20, "writer"), (2, 3, 21, "artist"), (3, 5, None, "artist"), (5, None, 20, "writer")]
    at_once = merges.merge_user_history(spark, lines(*first, *second), f"{tmp_dir}/b", 1)
    assert_same_rows(_rows(at_once), _rows(merged))


def test_current_versions_are_the_current_users(spark, odd):
    current = publish.user_history(spark, odd).where("valid_to is null").select("user_id", "age", "gender", "occupation", "zip_code")
    assert_same_rows(_rows(current), _rows(landing.upsert_users(spark, odd).select(*current.columns)))
    assert read_lines(spark, odd, USERS).count() > 0


@pytest.mark.parametrize("end", ["\n", "\r\n", "\r"])
def test_large_file_is_read_in_splits(spark, tmp_dir, end):
    values = [f"{k}\t{k % 7}\t{k % 5 + 1}\t{k}" if k % 11 else "x" * (k % 40) for k in range(3000)]
    with open(f"{tmp_dir}/lines.txt", "w", newline="") as file:
        file.write("".join(v + end for v in values))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1009b")
    try:
        lines = read_text_lines(spark, f"{tmp_dir}/lines.txt", line_sep=None)
        assert lines.select(F.spark_partition_id()).distinct().count() > 1
        assert {r.line_no: r.value for r in lines.collect()} == dict(enumerate(values, 1))
        loaded = publish.load_rating_file(spark, f"{tmp_dir}/lines.txt")
        assert (loaded.table.count(), loaded.quarantine.count()) == (2727, 273)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)

"""Reading raw files: lines, delimited fields and whole texts."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tessera.functions.fields import has_arity
from tessera.operators import profile
from tessera.operators.sampling import weighted_choice
from tessera.plans.landing import parse_ratings
from tessera.sources.landing import read_text_lines, scan_delimited


def _write(folder, name, data: bytes):
    path = os.path.join(folder, name)
    with open(path, "wb") as f:
        f.write(data)
    return path


def test_lines_keep_blanks_and_number_from_one(spark, tmp_dir):
    # Invented rating lines with a blank line, a header and a CRLF ending.
    _write(tmp_dir, "a.txt", b"1\t10\t5\t100\n\nuser\titem\trating\tts\n2\t20\t4\t200\r\n")
    lines = read_text_lines(spark, os.path.join(tmp_dir, "a.txt")).orderBy("line_no").collect()
    assert [r.line_no for r in lines] == [1, 2, 3, 4]
    assert [r.value for r in lines] == ["1\t10\t5\t100", "", "user\titem\trating\tts", "2\t20\t4\t200\r"]
    parsed = parse_ratings(read_text_lines(spark, os.path.join(tmp_dir, "a.txt")))
    assert sorted((r.user_id, r.rating) for r in parsed.table.collect()) == [("1", 5), ("2", 4)]
    assert parsed.quarantine.count() == 2


def test_lines_of_a_large_file_are_numbered_without_a_shuffle(spark, tmp_dir, capsys):
    _write(tmp_dir, "a.txt", b"a\nb\n")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for a file too large to broadcast
    try:
        read_text_lines(spark, os.path.join(tmp_dir, "a.txt")).explain()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_scan_delimited_by_position(spark, tmp_dir):
    # Invented purchase lines; a quoted product holds a comma.
    _write(tmp_dir, "p.csv", b'u1,pen,1.50\nu2,"ink, blue",4.00\n,,\n')
    df = scan_delimited(spark, os.path.join(tmp_dir, "p.csv"), ",",
                        {"user": 0, "product": 1, "price": 2})
    rows = [(r.user, r.product, r.price) for r in df.orderBy("line_no").collect()]
    assert rows == [("u1", "pen", "1.50"), ("u2", '"ink', ' blue"'), ("", "", "")]


def test_arity_drops_trailing_separators(spark):
    dates = ["01-Jan-1995", "01-Jan-1995-", "01-Jan-", "---", "a-b-c-d", "--1995"]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    got = [r.ok for r in df.select(has_arity("d", "-", 3).alias("ok")).collect()]
    assert got == [True, True, False, False, False, True]


def test_profile_helpers(spark):
    df = spark.createDataFrame([("a", 1, "1.10"), ("b", 2, "2.20"), ("a", 3, "0.70")],
                               "k string, n int, p string")
    assert profile.column_total(df, "n").first()[0] == 6
    assert profile.column_total(df, "p", money_scale=2).first()[0] == 4.0
    assert profile.column_mean(df, "n").first()[0] == 2.0
    assert [tuple(r) for r in profile.sort_by_count(df, "k").collect()] == [("a", 2), ("b", 1)]
    assert tuple(profile.most_frequent(df, "k").first()) == ("a", 2)


def test_weighted_choice_per_group(spark):
    rows = [(1, 0, 0.0), (1, 1, 2.0), (1, 2, 2.0), (2, 0, 1.0), (2, 1, 0.0)]
    df = spark.createDataFrame(rows, "g int, item int, w double")
    u = F.when(F.col("g") == 1, F.lit(0.75)).otherwise(F.lit(0.2))
    got = {r.g: r.item for r in weighted_choice(df, ["g"], "item", "w", u).collect()}
    # group 1: running sums 0, 2, 4 against 3 -> item 2; group 2: 1, 1 against 0.2 -> item 0
    assert got == {1: 2, 2: 0}

"""Field rules and operators on small tables built by the tests."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Window
from pyspark.sql import functions as F

from tessera.functions import fields
from tessera.operators import profile
from tessera.plans.catalog import catalog_summary, user_summary
from tessera.plans.purchases import purchase_summary
from tessera.plans.ratings import rating_summary


def test_release_year_rules(spark):
    dates = ["01-Jan-1995", "01-Jan-1995-", "--1995", "1995-01-02", "01-Jan-", "", "a-b-c-d",
             "unknown", "---"]
    df = spark.createDataFrame([(d,) for d in dates], "d string")
    got = [r.y for r in df.select(fields.release_year("d").alias("y")).collect()]
    assert got == ["1995", "1995", "1995", "02", None, None, None, None, None]


def test_number_rules(spark):
    texts = [" 3", "4.0", "four", "", "-7 ", "2147483648", "007", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.v for r in df.select(fields.parse_int("t").alias("v")).collect()]
    assert got == [3, None, None, None, -7, None, 7, None]
    prices = ["12.5", "$12.50", " 9.99", "N/A", "-3", "1.234", ""]
    df = spark.createDataFrame([(p,) for p in prices], "p string")
    got = [r.v for r in df.select(fields.parse_money("p").alias("v")).collect()]
    assert [None if v is None else str(v) for v in got] == ["12.50", None, "9.99", None, "-3.00",
                                                            None, None]


def test_split_keeps_empty_parts_and_one_cr(spark):
    df = spark.createDataFrame([("a|b|\r",), ("",), ("x\r\r",)], "v string")
    got = [(r.n, r.s) for r in df.select(
        fields.field_count(fields.strip_one_cr("v"), "|").alias("n"),
        fields.strip_one_cr("v").alias("s")).collect()]
    assert got == [(3, "a|b|"), (1, ""), (1, "x\r")]


def test_purchase_summary_ties_and_counts(spark):
    rows = [("u1", "pen", "1.50"), ("u2", "ink", "4.00"), ("u1", "ink", "4.00"),
            ("u3", "pen", "1.50"), ("u3", "desk", "90.00")]
    df = spark.createDataFrame(rows, "user string, product string, p string").select(
        "user", "product", F.col("p").cast("decimal(18,2)").alias("price"))
    assert tuple(purchase_summary(df).first()) == (5, 3, 101.0, "ink", 2)


def test_rating_summary_truncates(spark):
    rows = [("1", "a", 5), ("1", "b", 3), ("01", "a", 4), ("2", "a", 1), ("2", "a", 1)]
    df = spark.createDataFrame(rows, "user_id string, item_id string, rating int")
    assert tuple(rating_summary(df).first()) == (1, 5, 2.8, 1, 2)


def test_user_and_catalog_summaries(spark):
    users = spark.createDataFrame([("1", "F", "cook", "01234"), ("1", "F", "cook", "01234"),
                                   ("2", "M", "", "1234")],
                                  "user_id string, gender string, occupation string, zip_code string")
    assert tuple(user_summary(users).first()) == (3, 2, 2, 2)
    dates = ["01-Jan-1995", "01-Jan-1995-", "--1995", "1995-01-02", "01-Jan-", "", "a-b-c-d"]
    items = spark.createDataFrame([(str(i), d) for i, d in enumerate(dates)],
                                  "item_id string, release_date string").withColumn(
        "release_year", fields.release_year("release_date"))
    assert tuple(catalog_summary(items).first()) == (7, "1995", 3)


def test_empty_inputs_give_one_row(spark):
    empty = spark.createDataFrame([], "user string, product string, price decimal(18,2)")
    assert tuple(purchase_summary(empty).first()) == (0, 0, None, None, None)
    ratings = spark.createDataFrame([], "user_id string, item_id string, rating int")
    assert tuple(rating_summary(ratings).first()) == (None, None, None, None, None)


def test_ratio_sort_keys_order_fractions_exactly(spark):
    pairs = [(n, d) for d in (3, 7, 1_000_003, 1_000_033) for n in (1, 2, 5, 3_000_100, -4)]
    df = spark.createDataFrame(pairs, "n long, d long")
    keys = profile.ratio_sort_keys(F.col("n"), F.col("d"))
    got = [(r.n, r.d) for r in df.orderBy(*keys, "n", "d").collect()]
    want = sorted(pairs, key=lambda p: (Fraction(p[0], p[1]), p[0], p[1]))
    assert [Fraction(*p) for p in got] == [Fraction(*p) for p in want]


def test_rank_rows_matches_a_window(spark):
    df = spark.range(20000).select(F.col("id"), (F.col("id") * 7919 % 101).alias("g"))
    ranked = profile.rank_rows(df, [F.desc("g"), F.asc("id")], num_partitions=7)
    want = df.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("g"), F.asc("id"))))
    assert sorted(ranked.select("id", "rank").collect()) == sorted(want.select("id", "rank").collect())


def test_combine_rows_and_match_rate(spark):
    a = spark.createDataFrame([(1, 2)], "x long, y long")
    b = spark.createDataFrame([("k",)], "z string")
    assert tuple(profile.combine_rows(a, b).first()) == (1, 2, "k")
    df = spark.createDataFrame([(1,), (4,), (5,)], "r int")
    assert tuple(profile.match_rate(df, F.col("r") >= 4).first()) == (2, 3, 2 / 3)
    none = spark.createDataFrame([], "r int")
    assert tuple(profile.match_rate(none, F.col("r") >= 4).first()) == (0, 0, None)


def test_approximate_distinct_counts_hold_their_bound(spark):
    from tessera.operators.sketches import approx_distinct
    for count in (0, 1, 999, 20_000, 400_000):
        values = spark.range(2 * count).selectExpr(f"concat('v', id % {max(count, 1)}) AS v").unionByName(spark.sql("SELECT CAST(NULL AS STRING) AS v"))
        got = approx_distinct(values, "v", "n").first()["n"]
        assert got == count if count < 1000 else abs(got - count) <= 0.02 * count

"""Profile aggregates over any DataFrame: counts, totals, ranges, keyed
frequencies, top keys, match rates and global ranks.

Every operator is a declarative aggregation, so Spark combines partial
results map-side before shuffling; none gathers a key's rows into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import materialize


def combine_rows(*rows: DataFrame) -> DataFrame:
    """Zip one-row DataFrames with disjoint columns into a single row.

    The rows are unioned (missing columns as NULL) and folded with a
    maximum, which avoids a join between single-row results.
    """
    cols: list[str] = []
    types: dict[str, str] = {}
    for r in rows:
        for f in r.schema.fields:
            cols.append(f.name)
            types[f.name] = f.dataType.simpleString()
    padded = [r.select(*[F.col(c) if c in r.columns else F.lit(None).cast(types[c]).alias(c)
                         for c in cols]) for r in rows]
    unioned = reduce(DataFrame.unionByName, padded)
    return unioned.agg(*[F.max(c).alias(c) for c in cols])


def row_count(df: DataFrame, name: str = "n") -> DataFrame:
    """Rows, duplicates included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def distinct_counts(df: DataFrame, cols: list[str], prefix: str = "n_distinct_") -> DataFrame:
    """Exact number of distinct non-null values of each column, in one pass."""
    return df.agg(*[F.count_distinct(c).alias(prefix + c) for c in cols])


def column_total(df: DataFrame, col: str, money_scale: int | None = None) -> DataFrame:
    """Sum of a column: integers as bigint, money exactly as a decimal with
    `money_scale` digits, returned as a double."""
    if money_scale is None:
        return df.agg(F.sum(col).alias("total"))
    exact = F.sum(F.col(col).cast(f"decimal(38,{money_scale})"))
    return df.agg(exact.cast("double").alias("total"))


def column_mean(df: DataFrame, col: str) -> DataFrame:
    """Sum over row count as a double; NULL for no rows."""
    return df.agg(F.avg(col).alias("mean"))


def column_range(df: DataFrame, col: str) -> DataFrame:
    """Minimum and maximum of a column."""
    return df.agg(F.min(col).alias("min_value"), F.max(col).alias("max_value"))


def rows_per_key(n_rows: Column, n_keys: Column) -> Column:
    """Rows over distinct keys by truncating integer division; NULL for 0 keys."""
    return F.when(n_keys > 0, F.floor(n_rows / n_keys).cast("bigint"))


def ratio_sort_keys(num: Column, den: Column) -> list[Column]:
    """Sort keys that order fractions num/den exactly (den > 0).

    The integer part, then two 31-bit digits of the fractional part by long
    division. Two different fractions with denominators below 2^31 differ by
    at least 2^-62, so the keys never tie them, where a double quotient can.
    """
    n = den.cast("bigint")
    rem = F.pmod(num.cast("bigint"), n)
    keys = [_exact_quotient(num.cast("bigint") - rem, n)]
    for _ in range(2):
        shifted = F.shiftleft(rem, 31)
        digit_rem = F.pmod(shifted, n)
        keys.append(_exact_quotient(shifted - digit_rem, n))
        rem = digit_rem
    return keys


def _exact_quotient(multiple: Column, den: Column) -> Column:
    """multiple / den for a multiple of den, computed in decimals so that
    no precision is lost to doubles."""
    return (multiple.cast("decimal(20,0)") / den.cast("decimal(20,0)")).cast("bigint")


def count_by_key(df: DataFrame, key: str | list[str], name: str = "n") -> DataFrame:
    """Frequency table: one row per key value with its number of rows."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sort_by_count(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """Frequency table in descending order of count, then ascending key."""
    return count_by_key(df, key, name).orderBy(F.desc(name), F.asc(key))


def most_frequent(df: DataFrame, key: str, name: str = "n") -> DataFrame:
    """The commonest non-null key and its count; ties go to the smallest key.

    One row, NULLs when there is no key. A global minimum over
    (-count, key) replaces a sort of the whole frequency table.
    """
    freq = count_by_key(df.filter(F.col(key).isNotNull()), key, name)
    best = freq.agg(F.min(F.struct((-F.col(name)).alias("neg"), F.col(key))).alias("_b"))
    return best.select(F.col(f"_b.{key}").alias(key), (-F.col("_b.neg")).alias(name))


def match_rate(df: DataFrame, predicate: Column) -> DataFrame:
    """Rows satisfying a predicate, all rows, and their ratio (NULL for none)."""
    agg = df.agg(F.count_if(predicate).alias("n_matched"), F.count(F.lit(1)).alias("n"))
    return agg.select("n_matched", "n",
                      F.when(F.col("n") > 0, F.col("n_matched") / F.col("n")).alias("rate"))


def rank_rows(df: DataFrame, order: list[Column], name: str = "rank",
              num_partitions: int | None = None) -> DataFrame:
    """Add the 1-based position of every row in a total order.

    A window ordered over the whole table runs in one task. Instead the rows
    are range-partitioned on the order, numbered inside each partition, and
    shifted by the sizes of the partitions before them; only one count per
    partition travels to a tiny offsets table. The sorted partitions are
    checkpointed first, so the numbering and the partition sizes are read
    from the same fixed partitions. Ties in `order` get distinct consecutive
    positions, so `order` should end with a unique column.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(df.repartitionByRange(n, *order).sortWithinPartitions(*order))
    local = ranged.select("*", F.spark_partition_id().alias("_pid"),
                          F.monotonically_increasing_id().alias("_mid"))
    sizes = local.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this small window is bounded by the
    # partition count, not by the data.
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), 33)
    return (local.join(F.broadcast(offsets), "_pid")
            .withColumn(name, (F.col("_off") + local_index + 1).cast("int"))
            .drop("_pid", "_mid", "_off"))


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first k rows of a total order with their 1-based rank.

    `limit` after `orderBy` plans as a distributed top-k: each task keeps
    its own best k and only those are merged.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))

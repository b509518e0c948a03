"""Weighted draws."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.binding import bind


def draw_from_weights(weights: Column, u: Column, k: int | None = None) -> Column:
    """Index of the least k whose running weight sum is strictly greater
    than u * total.

    `weights` is a short array of non-negative weights. When its length k
    is known and small, the running sums are written out as k expressions
    that compile with the rest of the stage; otherwise one fold computes the
    total and a second walks the running sum, inside the row.
    """
    if k is not None and k <= 64:
        running, acc = [], None
        for i in range(k):
            acc = F.get(weights, i) if acc is None else acc + F.get(weights, i)
            running.append(acc)
        threshold = u * running[-1]
        below = sum(F.when(r <= threshold, 1).otherwise(0) for r in running)
        return F.least(below, F.lit(k - 1)).cast("int")

    def pick(threshold: Column) -> Column:
        start = F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("i"), F.lit(False).alias("done"))

        def step(acc: Column, x: Column) -> Column:
            s = acc.getField("s") + x
            passed = s > threshold
            return F.when(acc.getField("done"), acc).otherwise(F.struct(
                s.alias("s"), F.when(passed, acc.getField("i")).otherwise(acc.getField("i") + 1)
                .alias("i"), passed.alias("done")))
        walked = F.aggregate(weights, start, step)
        return F.least(walked.getField("i"), F.size(weights) - 1).cast("int")
    total = F.aggregate(weights, F.lit(0.0), lambda a, x: a + x)
    return bind(u * total, pick)


def weighted_choice(df: DataFrame, keys: list[str], item: str, weight: str,
                    u: Column) -> DataFrame:
    """One item per group drawn in proportion to its weight.

    Items are ordered ascending and the least item whose running weight is
    strictly greater than u * total is drawn; `u` must be constant within a
    group (a function of the keys). The items of a group are gathered, so
    groups must be small (one row per choice, such as K topics).
    """
    grouped = df.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(item, weight))).alias("_c"), F.first(u).alias("_u"))
    idx = draw_from_weights(F.transform("_c", lambda s: s.getField(weight)), F.col("_u"))
    return grouped.select(*keys, F.get(F.col("_c"), idx).getField(item).alias(item))

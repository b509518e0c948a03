"""Approximate profiles: distinct counts, quantiles and heavy hitters.

Each result is a small aggregate whose input work is a single pass with
partial aggregation; none gathers a group into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# log2 of the number of hashes that a theta sketch keeps. Up to that many
# distinct values it is exact; beyond, 2^16 hashes give a relative standard
# error near 0.4%, so a 2% bound holds beyond four standard errors. The sketch
# is one binary buffer per task, merged once.
THETA_LG_K = 16


def approx_distinct(df: DataFrame, col: str, name: str, lg_k: int = THETA_LG_K) -> DataFrame:
    """One-row estimate of the number of distinct non-null values of `col`, in one pass."""
    return df.agg(F.theta_sketch_estimate(F.theta_sketch_agg(col, lg_k)).cast("double").alias(name))


def approx_quantiles(df: DataFrame, col: str, qs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """(q, value) for each requested quantile; each value is an input value
    whose rank is within N/accuracy of q*N."""
    arr = F.percentile_approx(col, F.array(*[F.lit(q) for q in qs]), accuracy)
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), arr.alias("value"))
    return df.agg(zipped.alias("_z")).select(F.inline("_z")).select(
        F.col("q").cast("double").alias("q"), F.col("value").cast("bigint").alias("value"))


def heavy_hitters(df: DataFrame, key: str, min_share: float, name: str) -> DataFrame:
    """Keys holding at least `min_share` of all rows, with their counts.

    Counts come from one aggregation per key with map-side combining (a hot
    key is pre-counted inside every task), so they are exact and well within
    any error bound; the total is a scalar of the same aggregate.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total: Column = counts.agg(F.sum("_n")).scalar()
    return counts.filter(F.col("_n") >= total * min_share).select(
        key, F.col("_n").cast("double").alias(name))

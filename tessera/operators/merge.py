"""Latest-wins selection and merges keyed by an id.

The winner of a key is the row with the greatest ordering tuple. Taking a
maximum is associative, commutative and idempotent, so merging a second
batch into the result of a first gives the result of one run over both, and
replaying a merged batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: list[str], order: list[str],
                   payload: list[str]) -> DataFrame:
    """One row per key: the row whose `order` tuple is greatest.

    Implemented as a max over a struct, so it aggregates partially before
    the shuffle; a hot key never gathers its rows into one task.
    """
    best = F.max(F.struct(*[F.col(c) for c in order + payload])).alias("_best")
    return (df.groupBy(*key).agg(best)
            .select(*key, *[F.col(f"_best.{c}").alias(c) for c in order + payload]))


def merge_latest(current: DataFrame, batch: DataFrame, key: list[str], order: list[str],
                 payload: list[str]) -> DataFrame:
    """Merge a batch into a current table, keeping the latest row per key.

    Both inputs carry `key + order + payload` columns.
    """
    cols = key + order + payload
    return latest_per_key(current.select(*cols).unionByName(batch.select(*cols)),
                          key, order, payload)

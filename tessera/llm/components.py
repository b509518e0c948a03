"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.memory import releasing
from tessera.llm.tables import stored

LINKS_PER_TASK = 2_000_000


def _stars(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within one task's links, point every id at the smallest id it reaches."""
    links = list(batches)
    if not links:
        return
    ends = pd.concat(links)[["v", "u"]].to_numpy()
    ids, place = np.unique(ends, return_inverse=True)
    a, b = place.reshape(-1, 2).T
    root = np.arange(len(ids))
    while (root[a] != root[b]).any():
        lower = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], lower)
        np.minimum.at(root, root[b], lower)
        while (root[root] != root).any():
            root = root[root]
    joined = root != np.arange(len(ids))
    yield pd.DataFrame({"v": ids[joined], "u": ids[root[joined]]})


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(id, component) for every id that occurs in a link with another id.

    `component` is the smallest id reachable from `id`. Links are dealt to
    tasks of bounded size, and each task reduces its own to stars. If one task
    held them all, that is the result. Otherwise, every id's larger neighbours
    are pointed at its smallest neighbour, then its smaller ones, and the
    next round begins; the fixed point is one star around each smallest id.
    Null ends, self links and repeated links change nothing.
    """
    edges = stored(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("v"), F.least(a, b).alias("u")).distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("v", "u")), F.sum(F.col("u").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before, tasks = state, -(-state[0] // LINKS_PER_TASK)
        stars = (edges.repartition(tasks, "v") if tasks > 1 else edges.coalesce(1)).mapInPandas(releasing(_stars), "v long, u long")
        if tasks <= 1:
            edges = stored(stars, "links")
            break
        stars = stored(stars, "links")
        both = stars.unionByName(stars.select(F.col("u").alias("v"), F.col("v").alias("u")))
        lowest = both.groupBy("v").agg(F.least("v", F.min("u")).alias("low"))
        large = both.join(lowest, "v").where("u > v").select(F.col("u").alias("v"), F.col("low").alias("u")).distinct()
        small = large.join(large.groupBy("v").agg(F.min("u").alias("low")), "v")
        edges = stored(small.select("v", F.col("low").alias("u")).unionByName(
            small.where("u <> low").select(F.col("u").alias("v"), F.col("low").alias("u"))).distinct(), "links")
    return edges.select(F.col("v").alias("id"), F.col("u").alias("component")).unionByName(
        edges.select(F.col("u").alias("id"), F.col("u").alias("component")).distinct())

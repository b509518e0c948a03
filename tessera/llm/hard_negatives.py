"""Hard negatives for contrastive training, by threshold joins over embeddings.

An anchor's positives are the nearest rows of its own label. A hard negative is
a row of another label that scores almost as high as a positive. Both are found
by joins with a score threshold. A shard of rows is indexed by dimension,
those of most weight first, with the norm that each row has left from there on.
Partial scores are summed dimension by dimension, and a row leaves as soon as
its remaining norm can't lift it over any anchor's threshold, so its further
dimensions are never read. Thresholds start high and fall only for anchors
whose windows are not full yet.

Anchors and rows meet shard by shard, and each meeting returns no more rows
than an anchor can use.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.tables import stored

SHARD_ROWS = 10_000
ANCHOR_ROWS = 10_000
TOGETHER = 256  # anchors whose scores a task holds at once
SEGMENTS = 8
STEPS = 5
EXACT = 1 << 53  # doubles hold all integers below this


class DimensionIndex:
    """Rows cut into segments of dimensions, heaviest first, with the norm each has left before every segment."""

    def __init__(self, vectors: np.ndarray):
        self.order = np.argsort(-np.square(vectors, dtype=float).sum(axis=0), kind="stable")
        self.segments = [s for s in np.array_split(np.arange(len(self.order)), SEGMENTS) if len(s)]
        self.vectors = vectors[:, self.order]
        self.left = self.norms_left(self.vectors)

    def norms_left(self, vectors: np.ndarray) -> np.ndarray:
        squares = np.stack([np.square(vectors[:, s], dtype=float).sum(axis=1) for s in self.segments] or [np.zeros(len(vectors))], axis=1)
        return np.sqrt(np.cumsum(squares[:, ::-1], axis=1)[:, ::-1])

    def above(self, anchors: np.ndarray, floors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that reach the floor of at least one anchor, and their scores with all anchors."""
        anchors = anchors[:, self.order]
        left, rows = self.norms_left(anchors), np.arange(len(self.vectors))
        scores = np.zeros((len(anchors), len(rows)), self.vectors.dtype)
        for k, segment in enumerate(self.segments):
            # The margin covers rounding in the norms.
            most = scores + np.outer(left[:, k], self.left[rows, k]) * (1 + 1e-9) + 1e-6
            open_ = (most >= floors[:, None]).any(axis=0)
            rows, scores = rows[open_], scores[:, open_]
            scores += anchors[:, segment] @ self.vectors[np.ix_(rows, segment)].T
        return rows, scores


def first_in_windows(index: DimensionIndex, anchors: np.ndarray, highest: np.ndarray, floors: np.ndarray, count: int,
                     allowed: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(anchor, window, rows, scores): the first `count` allowed rows of each window, by falling score, then by place.

    A window holds the scores from its last floor up to `highest` (by anchor
    and window). `floors` has the steps in which its threshold falls.
    """
    full = np.zeros(highest.shape, bool)
    for step, low in enumerate(floors):
        waiting = np.flatnonzero(~full.all(axis=1))
        for start in range(0, len(waiting), TOGETHER):
            some = waiting[start:start + TOGETHER]
            rows, scores = index.above(anchors[some], np.where(full[some], np.inf, low[some]).min(axis=1))
            fits = allowed(some, rows)
            for window in range(highest.shape[1]):
                inside = fits & (scores >= low[some, window, None]) & (scores <= highest[some, window, None])
                done = ~full[some, window] & ((inside.sum(axis=1) >= count) | (step == len(floors) - 1))
                for k in np.flatnonzero(done):
                    found = np.flatnonzero(inside[k])
                    found = found[np.argsort(-scores[k, found], kind="stable")[:count]]
                    yield int(some[k]), window, rows[found], scores[k, found]
                full[some[done], window] = True


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Integer vectors as doubles, which multiply fast, unless a product could outgrow them."""
    whole = np.stack(vectors.to_list()).astype(np.int64)
    largest = float(np.square(whole, dtype=float).sum(axis=1).max())
    return whole.astype(float) if largest < EXACT else whole


def _both(rows: pd.DataFrame, anchors: pd.DataFrame) -> tuple[pd.DataFrame, DimensionIndex, np.ndarray]:
    rows = rows.sort_values("vec_id", ignore_index=True)
    x, q = _matrix(rows["vector"]), _matrix(anchors["vector"])
    kind = np.promote_types(x.dtype, q.dtype) if x.dtype == q.dtype else np.int64
    return rows, DimensionIndex(x.astype(kind)), q.astype(kind)


def _find_positives(count: int):
    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(anchors):
            rows, index, q = _both(rows, anchors)
            ids, labels, own, own_label = (t[c].to_numpy() for t in (rows, anchors) for c in ("vec_id", "label"))
            most = np.outer(np.linalg.norm(q.astype(float), axis=1), [index.left[:, 0].max()])
            floors = [most * (1 - 2 * k / STEPS) for k in range(1, STEPS)] + [np.full_like(most, -np.inf)]
            fits = lambda a, r: (labels[r] == own_label[a, None]) & (ids[r] != own[a, None])
            out = [(own[a], i, s) for a, _, r, score in first_in_windows(index, q, np.full_like(most, np.inf), np.array(floors), count, fits)
                   for i, s in zip(ids[r], score, strict=True)]
        return pd.DataFrame(out, columns=["anchor_id", "vec_id", "score"]).astype("int64")
    return run


def _find_negatives(count: int, low_percent: int):
    def run(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(rows) and len(anchors):
            rows, index, q = _both(rows, anchors)
            ids, labels, own, own_label = (t[c].to_numpy() for t in (rows, anchors) for c in ("vec_id", "label"))
            positives = anchors["positives"].to_list()
            width = max(map(len, positives))
            # Windows that an anchor lacks, and those of negative positives, hold nothing.
            highest = np.array([[p["score"] for p in some] + [-1] * (width - len(some)) for some in positives], float)
            floors = [np.where(highest < 0, np.inf, np.ceil(highest * (100 - (100 - low_percent) * k / STEPS) / 100)) for k in range(1, STEPS)]
            lowest = np.where(highest < 0, np.inf, -(-low_percent * highest.astype(np.int64) // 100))
            fits = lambda a, r: labels[r] != own_label[a, None]
            out = [(own[a], positives[a][w]["id"], i, s) for a, w, r, score in first_in_windows(index, q, highest, np.array([*floors, lowest]), count, fits)
                   for i, s in zip(ids[r], score, strict=True)]
        return pd.DataFrame(out, columns=["anchor_id", "positive_id", "negative_id", "negative_score"]).astype("int64")
    return run


def _meet(rows: DataFrame, anchors: DataFrame, shards: int, lots: int, run, schema: str) -> DataFrame:
    """Apply `run` to every shard of rows with every lot of anchors of equal length."""
    keys, tasks = ["dim", "shard", "lot"], shards * lots
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards))).withColumn("lot", F.explode(F.sequence(F.lit(0), F.lit(lots - 1))))
    anchors = anchors.withColumn("lot", F.pmod(F.xxhash64("vec_id"), F.lit(lots)).cast("int")).withColumn(
        "shard", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))))
    # Shards are small to send and slow to compare, so their number sets the tasks, not their bytes.
    return rows.repartition(tasks, *keys).groupBy(*keys).cogroup(anchors.repartition(tasks, *keys).groupBy(*keys)).applyInPandas(run, schema)


def mine_hard_negatives(vectors: DataFrame, anchors: str, positives: int = 5, negatives: int = 5, low_percent: int = 80, levels: int = 256) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), ranks from 1.

    `anchors` is a SQL condition on vec_id and label. A component x counts as
    floor(levels * x), and two rows score their integer inner product. Higher
    scores come first, and of equal ones the smaller vec_id. An anchor's
    positives are its first other rows of the same label. For each, the first
    rows of other labels that score from `low_percent` percent of its score up
    to its score are returned, none where no row does.

    Rows with a null vec_id, label or vector, or with a null or non-finite
    component take no part. Vectors of different lengths don't meet. A repeated
    vec_id counts once, with its smallest label and vector. Other columns are
    ignored, and an empty table gives an empty result. Scores are 64-bit.
    """
    whole = F.transform(F.col("embedding").cast("array<double>"), lambda x: F.floor(x * levels))
    finite = "vec_id is not null and label is not null and embedding is not null and forall(embedding, x -> x is not null and abs(x) < double('infinity'))"
    rows = stored(vectors.where(finite).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min(F.struct(F.col("label").cast("long").alias("label"), whole.alias("vector"))).alias("r")).select(
        "vec_id", "r.*", F.size("r.vector").alias("dim")), "mined-rows")
    chosen = rows.where(anchors)
    shards, lots = (max(1, math.ceil(t.count() / size)) for t, size in ((rows, SHARD_ROWS), (chosen, ANCHOR_ROWS)))

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    near = _meet(rows, chosen, shards, lots, _find_positives(positives), "anchor_id long, vec_id long, score long").withColumn(
        "place", F.row_number().over(best)).where(f"place <= {positives}")
    matched = stored(near.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct(F.col("vec_id").alias("id"), "score")).alias("positives")).join(chosen, "vec_id"), "mined-anchors")

    schema = "anchor_id long, positive_id long, negative_id long, negative_score long"
    ranked = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    found = _meet(rows, matched, shards, lots, _find_negatives(negatives, low_percent), schema).withColumn(
        "rank", F.row_number().over(ranked)).where(f"rank <= {negatives}")
    scores = matched.select(F.col("vec_id").alias("anchor_id"), F.inline("positives")).withColumnsRenamed({"id": "positive_id", "score": "positive_score"})
    return found.join(scores, ["anchor_id", "positive_id"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

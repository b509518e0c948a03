"""Bounded samples of labelled documents for fitting small models."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

MAX_SAMPLE_CHARS = 50_000_000


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """True for documents whose crc32 of the id as text falls in one fold: never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def _labelled(rows: DataFrame, label: str) -> DataFrame:
    return rows.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).alias("label")).where(
        "doc_id is not null and label is not null").distinct()


def _draw(seed: int) -> Column:
    """A number from 0 to 1 that depends on doc_id alone, not on how the rows are stored."""
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 30)) / (1 << 30)


def sample_by_label(rows: DataFrame, label: str, per_label: int, seed: int = 0) -> DataFrame:
    """About `per_label` rows (doc_id, label) of each label, without rows that lack either."""
    rows = _labelled(rows, label)
    keep = F.lit(False)
    for value, count in rows.groupBy("label").count().collect():
        keep = keep | ((F.col("label") == F.lit(value)) & (_draw(seed) < per_label / count))
    return rows.where(keep)


def sample_evenly(rows: DataFrame, label: str, total: int, seed: int = 0) -> DataFrame:
    """About `total` rows (doc_id, label), each label with its share, without rows that lack either."""
    rows = _labelled(rows, label)
    return rows.where(_draw(seed) < total / max(1, rows.count()))


def labelled_texts(docs: DataFrame, chosen: DataFrame, max_chars: int = MAX_SAMPLE_CHARS) -> list[tuple[object, str]]:
    """(label, whole text) of the chosen documents, in order of doc_id.

    `chosen` is a bounded sample, so it is sent to the scan of the documents
    and no other text is shuffled. The texts of a label have at most `max_chars`
    characters together; where there are more, the longest documents are left out.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    shortest_first = Window.partitionBy("label").orderBy(F.length("text"), "doc_id", "text").rowsBetween(Window.unboundedPreceding, 0)
    found = texts.join(F.broadcast(chosen), "doc_id").withColumn("total", F.sum(F.length("text")).over(shortest_first)).where(
        F.col("total") <= max_chars).select("doc_id", "label", "text").collect()
    return [(r["label"], r["text"]) for r in sorted(found, key=lambda r: (r["doc_id"], str(r["label"]), r["text"]))]


def fit_logistic(values: Iterable[float], labels: Iterable[int], steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn a one-dimensional score into a probability (Newton's method)."""
    import numpy as np

    x, y = np.asarray(list(values), float), np.asarray(list(labels), float)
    if not len(x) or y.min() == y.max():
        rate = (y.sum() + 1) / (len(y) + 2)
        return 0.0, float(np.log(rate / (1 - rate)))
    shift, scale = x.mean(), x.std() or 1.0
    z, w = np.stack([(x - shift) / scale, np.ones_like(x)]), np.zeros(2)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(w @ z, -30, 30)))
        w = w + np.linalg.solve((z * (p * (1 - p))) @ z.T + 1e-3 * np.eye(2), z @ (y - p) - 1e-3 * w)
    return float(w[0] / scale), float(w[1] - w[0] * shift / scale)


def documents_and_labels(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    return spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")

"""Toxicity by a character n-gram linear classifier with naive Bayes features.

A text is the set of its character n-grams, hashed into a fixed number of
features. Each feature is scaled by its naive Bayes log-count ratio: how much
more often it occurs in toxic than in clean labelled texts. A logistic
regression on the scaled features, trained on a bounded labelled sample, gives
the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import documents_and_labels, held_out, labelled_texts, sample_by_label
from tessera.llm.memory import release_memory

SAMPLE_ROWS = 1500
SIZES = (4, 6, 9)
FEATURE_BITS = 22
STEPS = 300
FEATURES = 4000
PENALTY = 1e-3
RATE = 2.0


class ToxicityModel(NamedTuple):
    chosen: np.ndarray  # hashed n-grams, sorted
    weights: np.ndarray
    offset: float


def ngrams(text: str | None) -> np.ndarray:
    """Hashed n-grams of a text in lower case, with runs of white space as one space, in order."""
    if not text:
        return np.empty(0, np.uint32)
    codes = np.frombuffer(f" {' '.join(text.lower().split())} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    mixed, found = np.zeros(len(codes), np.uint32), []
    for size in range(1, min(max(SIZES), len(codes)) + 1):
        mixed = mixed[:len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1:]
        if size in SIZES:
            found.append((mixed + np.uint32(size)) * np.uint32(0x9E3779B1) >> np.uint32(32 - FEATURE_BITS))
    return np.concatenate(found) if found else np.empty(0, np.uint32)


def fit_toxicity(examples: list[tuple[int, str]], steps: int = STEPS, penalty: float = PENALTY) -> ToxicityModel:
    """Logistic regression on binary features scaled by their log-count ratio.

    Only the features that tell the labels apart most surely are used.
    """
    labels = np.array([label for label, _ in examples], float)
    held = np.zeros((2, 1 << FEATURE_BITS), np.int32)
    for label, text in examples:
        held[int(label)][np.unique(ngrams(text))] += 1
    if not len(labels) or labels.min() == labels.max():
        rate = (labels.sum() + 1) / (len(labels) + 2)
        return ToxicityModel(np.empty(0, np.uint32), np.empty(0), float(np.log(rate / (1 - rate))))
    ratio = np.log((held[1] + 1) / (labels.sum() + 2)) - np.log((held[0] + 1) / ((1 - labels).sum() + 2))
    surety = np.abs(ratio) / np.sqrt(1 / (held[1] + 1) + 1 / (held[0] + 1))
    chosen = np.sort(np.argsort(-surety, kind="stable")[:FEATURES])
    used = np.zeros(len(ratio), bool)
    used[chosen] = True
    sets = [np.searchsorted(chosen, np.unique(found[used[found]])) for _, text in examples for found in [ngrams(text)]]
    index, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    ratio = ratio[chosen]
    value, weights, offset, momentum, drift = ratio[index], np.zeros(len(chosen)), 0.0, np.zeros(len(chosen)), 0.0
    rate = RATE / max(1.0, np.bincount(row, value ** 2, len(sets)).mean())
    for _ in range(steps):
        margin = np.bincount(row, weights[index] * value, len(sets)) + offset
        error = (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels) / len(labels)
        momentum = 0.9 * momentum - rate * (np.bincount(index, error[row] * value, len(chosen)) + penalty * weights)
        drift = 0.9 * drift - rate * error.sum()
        weights, offset = weights + momentum, offset + drift
    return ToxicityModel(chosen.astype(np.uint32), weights * ratio, offset)


class ToxicityScorer:
    """Scores texts; each n-gram counts once however often it occurs."""

    def __init__(self, model: ToxicityModel):
        self.offset = model.offset
        self.weights = np.zeros(1 << FEATURE_BITS, np.float32)
        self.weights[model.chosen] = model.weights

    def score(self, text: str | None) -> float:
        found = ngrams(text)
        found = np.unique(found[self.weights[found] != 0])
        margin = self.weights[found].sum(dtype=float) + self.offset
        return float(1 / (1 + np.exp(-np.clip(margin, -30, 30))))


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted) for every row, judged by its whole text.

    `score` is the probability that the text is toxic. Null and empty texts
    have no features and get the score of the offset alone. Null or repeated
    doc_ids are kept, every row on its own, and other columns are ignored.
    """
    scored = docs.select("doc_id", _score(F.col("text").cast("string"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _score(text: Column, model: ToxicityModel) -> Column:
    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        scorer = ToxicityScorer(model)
        try:
            for texts in batches:
                yield pd.Series([scorer.score(t) for t in texts], dtype=float)
        finally:
            release_memory()
    return score(text)


def without_toxic_documents(docs: DataFrame, model: ToxicityModel, threshold: float = 0.7) -> DataFrame:
    """The documents that score below the threshold, whatever their doc_id."""
    return docs.where(_score(F.col("text").cast("string"), model) < threshold)


def learn_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_ROWS) -> ToxicityModel:
    """A model from about `per_label` toxic and as many clean documents among (doc_id, toxic)."""
    model = fit_toxicity(labelled_texts(docs, sample_by_label(labels, "toxic", per_label)))
    release_memory()
    return model


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of each document; a third of the documents is never learned from."""
    docs, labels = documents_and_labels(spark, sf_dir)
    out = held_out(F.col("doc_id"), 3, 1)
    scored = score_toxicity(docs, learn_toxicity(docs, labels.where(~out)))
    return scored.select("doc_id", out.alias("held_out"), "score", "predicted")

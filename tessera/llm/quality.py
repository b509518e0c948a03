"""Text quality by compression against good and bad examples.

Two zstandard dictionaries are trained, one on text labelled good and one on
text labelled bad. A text is compressed with both, in blocks small enough that
the dictionary matters throughout. The difference of the compressed sizes,
relative to the text's own size, shows which examples the text resembles, and
a logistic curve fitted on further labelled rows turns it into a probability.
Text that merely repeats itself compresses well either way; its difference is
near zero, below that of good text.
"""

from __future__ import annotations

import zlib
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import documents_and_labels, fit_logistic, held_out, labelled_texts, sample_evenly

SAMPLE_ROWS = 4000
DICTIONARY_BYTES = 112_640
BLOCK_BYTES = 512
LEVEL = 3


class QualityModel(NamedTuple):
    good: bytes
    bad: bytes
    slope: float
    offset: float


def _blocks(text: str) -> list[bytes]:
    data = text.encode("utf-8", "surrogatepass")
    return [data[k:k + BLOCK_BYTES] for k in range(0, len(data), BLOCK_BYTES)]


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary; too little text to train on serves, whole, as one itself."""
    samples = [block for text in texts for block in _blocks(text)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)


@lru_cache(maxsize=8)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    if data:
        data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def size_difference(text: str | None, good: bytes, bad: bytes) -> float:
    """Bytes that the good examples save over the bad ones, per byte of text; 0 for an empty text."""
    if not text:
        return 0.0
    blocks = _blocks(text)
    with_good, with_bad = (sum(len(_compressor(d).compress(block)) for block in blocks) for d in (good, bad))
    return (with_bad - with_good) / sum(map(len, blocks))


def fit_quality(examples: list[tuple[int, str]]) -> QualityModel:
    """Dictionaries from two thirds of the examples, the curve from the rest."""
    part = [zlib.crc32(text.encode("utf-8", "surrogatepass")) % 3 for _, text in examples]
    learn = [x for x, k in zip(examples, part, strict=True) if k]
    good, bad = (_dictionary([text for label, text in learn if label == wanted]) for wanted in (1, 0))
    rest = [(size_difference(text, good, bad), label) for (label, text), k in zip(examples, part, strict=True) if not k]
    return QualityModel(good, bad, *fit_logistic([x for x, _ in rest], [y for _, y in rest]))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.7) -> DataFrame:
    """(doc_id, score, predicted) for every row, judged by its whole text.

    `score` is the probability that the text is good. Null and empty texts
    show no difference and get the score of a text that resembles both kinds
    equally. Null or repeated doc_ids are kept, every row on its own, and other
    columns are ignored.
    """
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        value = np.array([size_difference(t, model.good, model.bad) for t in texts], float)
        return pd.Series(1 / (1 + np.exp(-np.clip(model.slope * value + model.offset, -30, 30))))
    scored = docs.select("doc_id", score(F.col("text").cast("string")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of each document; a quarter of the documents is never learned from."""
    docs, labels = documents_and_labels(spark, sf_dir)
    out = held_out(F.col("doc_id"), 4, 2)
    chosen = sample_evenly(labels.where(~out), "quality", SAMPLE_ROWS)
    scored = score_quality(docs, fit_quality(labelled_texts(docs, chosen)))
    return scored.select("doc_id", out.alias("held_out"), "score", "predicted")

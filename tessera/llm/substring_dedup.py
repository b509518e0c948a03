"""Removal of passages that an earlier document already has, found by difference-cover anchors.

A passage counts as repeated if a whole window of words also stands in a
document with a smaller doc_id. Hashing every window of every document would
move the whole corpus. Instead, short runs of words (anchors) are hashed only
at positions that belong to a difference cover modulo a period: for any two
positions of an equal window there is one shift below the period that brings
both onto the cover, so any two equal windows share an aligned anchor. Only
around anchors that several documents hold are whole windows hashed and
compared. Both comparisons work on key ranges and never list pairs, so a
passage may stand in any number of documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.fragments import (PACKED_SCHEMA, RETURNED_SCHEMA, TEXT_BYTES_PER_FRAGMENT, Bucket, Fragment, fragment_count,
                                   fragment_of, numbered, pack)
from tessera.llm.words import RunHasher, words_of

PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)  # every difference modulo 31 occurs between two of these

_WORD = re.compile(r"[^\x20\x09-\x0D]+")


def anchor_starts(n_words: int, anchor_words: int) -> np.ndarray:
    """Positions of the anchors of a document of `n_words` words."""
    starts = np.arange(max(0, n_words - anchor_words + 1))
    return starts[np.isin(starts % PERIOD, COVER)]


def _among(keys: np.ndarray, returned: bytes, fragments: int) -> np.ndarray:
    return np.isin(numbered(keys, fragment_of(keys, fragments)), np.frombuffer(returned, np.uint64))


def _anchor_keys(text: str | None, window: int) -> np.ndarray:
    """Distinct anchors; a document without a whole window can neither lose nor cause a removal."""
    hasher, anchor = RunHasher(words_of(text)), window - PERIOD + 1
    return np.unique(hasher.runs(anchor, anchor_starts(hasher.n_words, anchor))) if hasher.n_words >= window else np.empty(0, np.uint64)


def _window_keys(text: str | None, shared: bytes, window: int, fragments: int) -> np.ndarray:
    """Distinct windows around the anchors that other documents hold too."""
    hasher, anchor = RunHasher(words_of(text)), window - PERIOD + 1
    if hasher.n_words < window:
        return np.empty(0, np.uint64)
    starts = anchor_starts(hasher.n_words, anchor)
    hits = starts[_among(hasher.runs(anchor, starts), shared, fragments)]
    # Windows that hold the anchor within their first PERIOD positions.
    edges = np.zeros(hasher.n_words + 2, np.int64)
    np.add.at(edges, np.maximum(hits - PERIOD + 1, 0), 1)
    np.add.at(edges, hits + 1, -1)
    return np.unique(hasher.runs(window, np.flatnonzero(np.cumsum(edges)[:hasher.n_words - window + 1] > 0)))


def _pack_anchors(window: int, fragments: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from pack(((doc_id, _anchor_keys(text, window)) for docs in batches
                         for doc_id, text in zip(docs["doc_id"], docs["text"], strict=True)), fragments)
    return run


def _pack_windows(window: int, fragments: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from pack(((doc_id, _window_keys(text, parts, window, fragments)) for docs in batches
                         for doc_id, text, parts in zip(docs["doc_id"], docs["text"], docs["parts"], strict=True)), fragments)
    return run


def _held_elsewhere(earlier_only: bool, fragments: int):
    """Per document, its keys that another document (or an earlier one) holds too."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        part = Fragment(rows)
        order, runs = part.by_key()
        docs, sizes = np.repeat(part.ids, part.sizes)[order], np.diff(np.append(runs, len(order)))
        lowest = np.minimum.reduceat(docs, runs)
        hit = np.empty(len(order), bool)
        hit[order] = np.repeat(lowest, sizes) < docs if earlier_only else np.repeat(
            lowest < np.maximum.reduceat(docs, runs), sizes)
        return part.send_back(hit, fragments)
    return run


def _gather(rows: pd.DataFrame) -> pd.DataFrame:
    bucket = Bucket(rows)
    return pd.DataFrame([(bucket.ids[k], bucket.keys[bucket.bounds[k]:bucket.bounds[k + 1]].tobytes()) for k in np.flatnonzero(bucket.kept)],
                        columns=["doc_id", "parts"])


def _per_document(packed: DataFrame, earlier_only: bool, fragments: int) -> DataFrame:
    hits = packed.groupBy("fragment").applyInPandas(_held_elsewhere(earlier_only, fragments), RETURNED_SCHEMA)
    return hits.groupBy("bucket").applyInPandas(_gather, "doc_id long, parts binary")


def cut_words(text: str, removed: np.ndarray) -> str:
    """The text without the words marked in `removed`; the rest keeps its own white space."""
    spans = [m.span() for m in _WORD.finditer(text)]
    kept = np.flatnonzero(~removed)
    if not len(kept):
        return ""
    breaks = np.flatnonzero(np.diff(kept) > 1)
    return " ".join(text[spans[a][0]:spans[b][1]] for a, b in zip(
        kept[np.concatenate([[0], breaks + 1])], kept[np.append(breaks, len(kept) - 1)], strict=True))


def cut_repeated_passages(docs: DataFrame, window: int = 50, text_bytes_per_fragment: int = TEXT_BYTES_PER_FRAGMENT * PERIOD // len(COVER)) -> DataFrame:
    """(row, cut): each input row as a struct, and cut.text, cut.n_words, cut.n_removed.

    A word goes if a window of `window` consecutive words covers it whose words
    also stand, in order and consecutive, in a document with a smaller doc_id.
    Windows are judged on the input, not on what is left. Words are runs of
    characters other than ASCII white space, compared as they are. Texts that
    lose nothing stay as they are; a null text stays null and has no words.
    Rows without a doc_id are neither judged nor a ground for removals. Rows
    that share a doc_id are never earlier than one another.
    """
    if window < PERIOD:
        raise ValueError(f"window must hold at least {PERIOD} words")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    fragments = fragment_count(texts, text_bytes=text_bytes_per_fragment)
    shared = _per_document(texts.mapInPandas(_pack_anchors(window, fragments), PACKED_SCHEMA), False, fragments)
    repeated = _per_document(texts.join(shared, "doc_id").mapInPandas(
        _pack_windows(window, fragments), PACKED_SCHEMA), True, fragments)

    @F.pandas_udf("text string, n_words long, n_removed long")
    def cut(text: pd.Series, parts: pd.Series) -> pd.DataFrame:
        out = []
        for t, found in zip(text, parts, strict=True):
            words = words_of(t)
            removed = np.zeros(len(words), bool)
            if found is not None and len(words) >= window:
                hits = np.flatnonzero(_among(RunHasher(words).runs(window), found, fragments))
                edges = np.zeros(len(words) + 1, np.int64)
                edges[hits] += 1
                edges[hits + window] -= 1
                removed = np.cumsum(edges)[:-1] > 0
                t = cut_words(t, removed) if removed.any() else t
            out.append((t, len(words), int(removed.sum())))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("doc_id"))
    return rows.join(repeated, "doc_id", "left").select("row", cut(F.col("row.text").cast("string"), "parts").alias("cut"))


def without_repeated_passages(docs: DataFrame, **settings) -> DataFrame:
    """The documents with repeated passages cut out of `text`, all columns kept."""
    return cut_repeated_passages(docs, **settings).select(
        *(F.col("cut.text").alias(c) if c == "text" else F.col(f"row.`{c}`").alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Words that each document loses to earlier documents, and a digest of the words it keeps."""
    done = cut_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    words = F.trim(F.regexp_replace(F.coalesce("cut.text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return done.select("row.doc_id", "cut.n_words", "cut.n_removed", F.sha2(words, 256).alias("kept_sha256"))

"""Quality rules by tokeniser fertility.

A public vocabulary was learned from ordinary text, so it cuts ordinary text
into few, varied tokens. Text that it cuts much finer or coarser than other
texts of the same language, that falls back to parts of characters, or that
uses few different tokens, is probably not prose. What is ordinary is read from the
corpus: for each language and each size class of document, the quartiles of a
measure give a band, and a document outside a band is rejected. Documents
without a language are grouped by their main script.
"""

from __future__ import annotations

import base64
import os
import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.byte_pairs import SPLIT_PATTERN, pieces_of
from tessera.llm.tables import stored
from tessera.llm.words import RunHasher, words_of

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
BAND_WIDTH = 2.5  # a band reaches this many interquartile ranges beyond the quartiles
LEAST_WIDTH = 0.05  # and at least this much of them, or this much for a share
GRID = 1000  # measures are rounded to thousandths before their quartiles are taken

MEASURES = ["chars_per_token", "byte_share", "token_entropy"]
_SCHEMA = ("group string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "n_tokens long, chars_per_token double, byte_share double, token_entropy double")
_SYMBOLS = regex.compile(r"[#*$%&|<>]")
_BLANKS = " \t\n\v\f\r"


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split("\n") if line.strip(_BLANKS)]
    return len(lines) - len(set(lines))


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """Words covered by runs of `window` words that occur at least twice, the first occurrence included."""
    runs = RunHasher(words).runs(window)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(runs, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int((np.cumsum(edges) > 0).sum())


def main_script(text: str) -> str:
    """The script of most letters, as character names begin (LATIN, CYRILLIC); empty without letters."""
    scripts = Counter()
    for char, count in Counter(text).items():
        if char.isalpha():
            scripts[unicodedata.name(char, "OTHER").split(" ")[0].split("-")[0]] += count
    return min(scripts, key=lambda s: (-scripts[s], s), default="")


class Vocabulary:
    """A byte-level vocabulary, and which of its tokens are no whole characters."""

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.encoding = tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})
        self.is_part = np.zeros(max(table.values()) + 1, bool)
        self.is_part[[rank for token, rank in table.items() if "\ufffd" in token.decode("utf-8", "replace")]] = True

    def measures(self, text: str) -> tuple[int, float, float, float]:
        """Tokens, characters per token, share of tokens that fall back to bytes, and bits of entropy per token."""
        ids = np.array([k for piece in pieces_of(text) for k in self.encoding.encode_ordinary(piece)], np.int64)
        if not len(ids):
            return 0, 0.0, 0.0, 0.0
        share = np.unique(ids, return_counts=True)[1] / len(ids)
        return len(ids), len(text) / len(ids), float(self.is_part[ids].mean()), float(-(share * np.log2(share)).sum())


def text_measures(text: Column, language: Column, ranks: bytes) -> Column:
    """A struct of each text's counts and vocabulary measures; null counts as empty.

    `group` is the two-letter language code, or the main script without one.
    """
    @F.pandas_udf(_SCHEMA)
    def measure(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        vocabulary = Vocabulary(ranks)
        for texts, codes in batches:
            rows = []
            for text, code in zip(texts, codes, strict=True):
                text = text or ""
                words = words_of(text)
                chars = len(text) - sum(map(text.count, _BLANKS))
                rows.append((code or main_script(text), len(words), chars, len(_SYMBOLS.findall(text)), duplicate_lines(text),
                             repeated_words(words), *vocabulary.measures(text)))
            yield pd.DataFrame(rows, columns=[field.split()[0] for field in _SCHEMA.split(", ")])
    return measure(text, language)


def _size_class() -> Column:
    """Documents within a factor of two in characters: entropy grows with length."""
    return F.floor(F.log2(F.greatest("word_chars", F.lit(1)))).cast("int")


def rejection_bands(measured: DataFrame) -> DataFrame:
    """(group, size_class, <measure>_low, <measure>_high): what is ordinary, from all documents.

    The quartiles are exact on a grid of thousandths, so partial counts are
    small whatever the number of documents.
    """
    bands = None
    for name in MEASURES:
        counts = measured.where("n_tokens > 0").groupBy("group", _size_class().alias("size_class"), F.round(F.col(name) * GRID).alias("value")).count()
        quartiles = counts.groupBy("group", "size_class").agg(F.percentile("value", F.array(F.lit(0.25), F.lit(0.75)), F.col("count")).alias("q"))
        low, high = F.col("q")[0] / GRID, F.col("q")[1] / GRID
        reach = F.greatest(BAND_WIDTH * (high - low), LEAST_WIDTH * (F.lit(1.0) if name == "byte_share" else high))
        band = quartiles.select("group", "size_class", (low - reach).alias(f"{name}_low"), (high + reach).alias(f"{name}_high"))
        bands = band if bands is None else bands.join(band, ["group", "size_class"])
    return bands


def judge_documents(docs: DataFrame, ranks: bytes, language: str | None = "lang") -> DataFrame:
    """Counts, vocabulary measures and verdict for every row: doc_id, ..., base_failed, kept.

    `base_failed` marks texts of fewer than ten words, and texts with over a
    fifth of their words in repeated five-word runs. `kept` is false for those
    and for texts with a measure outside the band of their language and size;
    a text that is alone in both sets its own band.
    Null, empty and blank texts have no words and fail. Null or repeated
    doc_ids are kept as they are, every row on its own; an empty table gives an
    empty result. `language` names a column of language codes, null where
    there is none; other columns are ignored.
    """
    code = F.regexp_extract(F.lower(F.col(language).cast("string")), "^([a-z]{2})(?![a-z])", 1) if language else F.lit(None).cast("string")
    measured = stored(docs.select("doc_id", text_measures(F.col("text").cast("string"), code, ranks).alias("m")).select("doc_id", "m.*"), "fertility")
    # At most 676 codes and 200 scripts, with 64 size classes each.
    bands = F.broadcast(rejection_bands(measured))
    ordinary = F.lit(True)
    for name in MEASURES:
        value = F.round(F.col(name) * GRID) / GRID
        ordinary = ordinary & value.between(F.col(f"{name}_low"), F.col(f"{name}_high"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.withColumn("size_class", _size_class()).join(bands, ["group", "size_class"], "left").withColumn("base_failed", failed)
    return judged.select("doc_id", *(field.split()[0] for field in _SCHEMA.split(", ")), "base_failed",
                         (~F.col("base_failed") & F.coalesce(ordinary, F.lit(False))).alias("kept"))


def document_fertility(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents read like ordinary text of their language, with the counts behind each verdict."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        ranks = file.read()
    judged = judge_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), ranks)
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "group", "n_tokens", *MEASURES)

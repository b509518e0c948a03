"""Byte-level BPE encoding and decoding by a local rank file.

Token ids travel as packed little-endian unsigned 32-bit integers, four bytes
each, so a column of them is compact and can be hashed or measured by built-in
functions. Texts of any length are cut at boundaries that no match of the
split pattern can cross, so the pieces encode exactly as the whole.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# How texts are split before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
PIECE_CHARS = 100_000

# White space only ever begins a match, so a match always ends before a space that follows a sign.
_BOUNDARY = re.compile(r"(?<=[!-~])(?=[ \n])")


def rank_file(tokenizer_dir: str | None = None) -> bytes:
    """The rank file's content, read where the job is planned and sent to the tasks."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks.splitlines() if line)}
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={})


def pieces_of(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a long text at the first safe boundary after every `size` characters."""
    start = 0
    while len(text) - start > size:
        found = _BOUNDARY.search(text, start + size)
        if not found:
            break
        yield text[start:found.start()]
        start = found.start()
    yield text[start:]


def encode_text(text: str | None, encoding: tiktoken.Encoding) -> bytes:
    return b"".join(np.array(encoding.encode_ordinary(piece), "<u4").tobytes() for piece in pieces_of(text or ""))


def encoded(text: Column, ranks: bytes) -> Column:
    """Packed token ids of a text column, without special tokens; null counts as empty."""
    @F.pandas_udf("binary")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks)
        for texts in batches:
            yield pd.Series([encode_text(t, encoding) for t in texts], dtype=object)
    return encode(text)


def decoded(ids: Column, ranks: bytes) -> Column:
    """The raw bytes that packed token ids stand for; null gives null."""
    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(ranks)
        for packed in batches:
            yield pd.Series([None if p is None else encoding.decode_bytes(np.frombuffer(p, "<u4").tolist()) for p in packed], dtype=object)
    return decode(ids)


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, ids, decoded) for every row: its packed token ids and the bytes they decode to.

    Null and empty texts have no tokens. Null or repeated doc_ids are kept as
    they are, every row on its own; other columns are ignored.
    """
    ids = docs.select("doc_id", encoded(F.col("text").cast("string"), ranks).alias("ids"))
    return ids.select("doc_id", "ids", decoded(F.col("ids"), ranks).alias("decoded"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token count of each document, with digests of its ids and of the text they decode to."""
    done = encode_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), rank_file())
    return done.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))

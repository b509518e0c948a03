"""Token counts of documents without token ids.

A tokenizer treats every pre-token (a word with its space, a number, a run of
signs) on its own, and texts repeat most of them. So the pieces of a pre-token
are counted once, the counts are joined to each document's pre-token
frequencies, and their products summed. The join happens inside each task, on
a bounded stretch of documents at a time: nothing is shuffled.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.byte_pairs import SPLIT_PATTERN

TOKENIZER_FILE = "byte_bpe_50k.json"
KNOWN_PRE_TOKENS = 500_000  # remembered by each Python worker before it starts afresh
STRETCH_CHARS = 2_000_000

# Characters whose letter, number and space classes no Unicode version has changed.
_SETTLED = regex.compile(r"[\t-\r\x20-\x7e\xa0-ɏЀ-џ‐-‧‰-⁞€]*")


class PieceCounter:
    """Counts the tokens of texts as the tokenizer in a JSON file would produce them."""

    def __init__(self, tokenizer_json: str, known: int = KNOWN_PRE_TOKENS):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.split = regex.compile(SPLIT_PATTERN)
        self.limit, self.known = known, {}

    def _pre_tokens(self, text: str) -> list[str]:
        """Pre-tokens by the split pattern; unusual characters go through the library's own splitter."""
        if _SETTLED.fullmatch(text):
            return self.split.findall(text)
        return [text[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _pieces(self, pre_token: str) -> int:
        mapped = self.tokenizer.pre_tokenizer.pre_tokenize_str(pre_token)
        return sum(len(self.tokenizer.model.tokenize(part)) for part, _ in mapped)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text."""
        # Special strings in a text are tokens of their own, which only the whole tokenizer finds.
        special = {k for k, text in enumerate(texts) if any(s in text for s in self.added)}
        frequencies = [None if k in special else Counter(self._pre_tokens(text)) for k, text in enumerate(texts)]
        if len(self.known) > self.limit:
            self.known.clear()
        for pre_token in set().union(*(f for f in frequencies if f)).difference(self.known):
            self.known[pre_token] = self._pieces(pre_token)
        return [len(self.tokenizer.encode(text, add_special_tokens=False).ids) if f is None
                else sum(self.known[pre_token] * n for pre_token, n in f.items())
                for text, f in zip(texts, frequencies, strict=True)]


def _stretches(texts: pd.Series) -> Iterator[list[str]]:
    stretch, chars = [], 0
    for text in texts:
        stretch.append(text or "")
        chars += len(stretch[-1])
        if chars >= STRETCH_CHARS:
            yield stretch
            stretch, chars = [], 0
    yield stretch


def token_count(text: Column, tokenizer_json: str) -> Column:
    """Tokens of a text column, without begin, end or other template tokens; null counts as empty."""
    @F.pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = PieceCounter(tokenizer_json)
        for texts in batches:
            yield pd.Series([n for stretch in _stretches(texts) for n in counter.count(stretch)], dtype="int64")
    return count(text)


def count_document_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 1024) -> DataFrame:
    """(doc_id, n_bytes, n_tokens, over_limit) for every row.

    Null and empty texts have no bytes and no tokens. Null or repeated doc_ids
    are kept as they are, every row on its own; other columns are ignored.
    """
    text = F.col("text").cast("string")
    counted = docs.select("doc_id", F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(text, tokenizer_json).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds 1,024 tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        return count_document_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), file.read())

"""Spelling variants of words by blocked Gram matrices of letter counts.

One inserted, deleted or replaced letter changes a word's letter counts by at
most two in squared distance, and its length by at most one. So words are put
into blocks by length and by how many letters of each group they have. For two
adjacent blocks, one matrix product gives the squared distances of all their
words; the few pairs at most two apart are then compared letter by letter.
Common words near a rare one are taken for its proper form.
"""

from __future__ import annotations

import math
import re
import string
from collections import Counter
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored

LETTER_RUNS = re.compile("[A-Za-zÀ-ÿ]+")
COUNTED_WORDS = 100_000  # distinct words that a task counts before it sends them on
LETTER_GROUPS = 3  # more groups make more and smaller blocks, for vocabularies of many millions
BLOCK_WORDS = 2000
PAIRS_PER_TASK = 200
DIMENSIONS = 64  # letters are counted by code modulo this; sharing a place never moves words apart
COMPARED_LETTERS = 1_000_000


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter[str] = Counter()
    for docs in batches:
        for text in docs["text"]:
            counts.update(LETTER_RUNS.findall(text))
            if len(counts) > COUNTED_WORDS:
                yield pd.DataFrame({"run": list(counts), "n": list(counts.values())})
                counts.clear()
    if counts:
        yield pd.DataFrame({"run": list(counts), "n": list(counts.values())})


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) for all runs of Latin letters in the texts, with A-Z as a-z."""
    runs = docs.select(F.col("text").cast("string").alias("text")).where("text is not null").mapInPandas(_count_runs, "run string, n long")
    word = F.translate("run", string.ascii_uppercase, string.ascii_lowercase)
    return runs.groupBy(word.alias("word")).agg(F.sum("n").alias("n"))


def _letters(words: list[str], length: int, from_end: bool = False) -> np.ndarray:
    """Code points of the words, one row each, padded with zeros to `length`."""
    sizes = np.array([len(w) for w in words])
    rows = np.zeros((len(words), length), np.uint32)
    place = np.arange(length)
    inside = place >= length - sizes[:, None] if from_end else place < sizes[:, None]
    rows[inside] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    return rows


def _letter_counts(words: list[str], dimensions: int) -> np.ndarray:
    flat = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32) % dimensions
    owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
    return np.bincount(owner * dimensions + flat, minlength=len(words) * dimensions).reshape(len(words), dimensions)


def near_pairs(left: list[str], right: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words of two lists that differ by one inserted, deleted or replaced letter."""
    x, y = (_letter_counts(words, DIMENSIONS).astype(np.float32) for words in (left, right))
    distance = (x * x).sum(axis=1)[:, None] + (y * y).sum(axis=1) - 2 * (x @ y.T)
    a, b = np.nonzero(distance <= 2.5)
    length = max(map(len, [*left, *right]))
    sizes_a, sizes_b = (np.array([len(w) for w in words]) for words in (left, right))
    forward, backward = ([_letters(words, length, end) for words in (left, right)] for end in (False, True))
    near = np.zeros(len(a), bool)
    step = max(1, COMPARED_LETTERS // length)
    for start in range(0, len(a), step):
        part = slice(start, start + step)
        i, j = a[part], b[part]
        differ = forward[0][i] != forward[1][j]
        ahead = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
        behind = backward[0][i][:, ::-1] != backward[1][j][:, ::-1]
        after = np.where(behind.any(axis=1), behind.argmax(axis=1), length)
        shorter, longer = np.minimum(sizes_a[i], sizes_b[j]), np.maximum(sizes_a[i], sizes_b[j])
        near[part] = np.where(shorter == longer, differ.sum(axis=1) == 1, (longer == shorter + 1) & (ahead + after >= shorter))
    return a[near], b[near]


def _compare_blocks(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word with near words in a pair of blocks: how many, and the most frequent one."""
    for rows in pairs:
        for word, n, near, other_n, same in rows.itertuples(index=False):
            a, b = near_pairs(list(word), list(near))
            found = pd.DataFrame({"word": word[a], "near": near[b], "near_n": other_n[b]})
            if not same:
                found = pd.concat([found, pd.DataFrame({"word": near[b], "near": word[a], "near_n": n[a]})])
            if len(found):
                found = found.sort_values(["word", "near_n", "near"], ascending=[True, False, True], kind="stable")
                yield found.groupby("word", sort=False).agg(n_near=("near", "size"), near_n=("near_n", "first"), near=("near", "first")).reset_index()


def _blocks(words: DataFrame, groups: int, block_words: int) -> DataFrame:
    """(cell, block, words): words that agree in the letters of each group, at most about `block_words` together."""
    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                yield rows.assign(cell=list(_letter_counts(rows["word"].tolist(), groups)))

    placed = words.mapInPandas(place, "word string, n long, cell array<int>")
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / block_words).alias("blocks"))
    return placed.join(sizes, "cell").groupBy("cell", F.pmod(F.xxhash64("word"), "blocks").alias("block")).agg(
        F.collect_list(F.struct("word", "n")).alias("words"))


def _near_words(words: DataFrame, groups: int, block_words: int) -> DataFrame:
    """(word, n_near, near_n, near) for each word that has near words."""
    blocks = stored(_blocks(words, groups, block_words), "word-blocks")
    # One edit adds a letter to a group, takes one from a group, or moves one between two groups.
    steps = [s for s in product((-1, 0, 1), repeat=groups) if s.count(1) <= 1 and s.count(-1) <= 1 and s >= (0,) * groups]
    moved = F.explode(F.array(*(F.array(*(F.col("cell")[k] + F.lit(d) for k, d in enumerate(step))) for step in steps)))
    pairs = blocks.withColumn("other_cell", moved).join(blocks.select(*(F.col(c).alias(f"other_{c}") for c in blocks.columns)), "other_cell").where(
        "cell <> other_cell or block <= other_block")
    # Blocks are small to send and slow to compare, so their number sets the tasks, not their bytes.
    tasks = math.ceil(blocks.count() * len(steps) / PAIRS_PER_TASK)
    found = pairs.select("words.word", "words.n", F.col("other_words.word").alias("near"), F.col("other_words.n").alias("near_n"), F.expr(
        "cell = other_cell and block = other_block").alias("same")).repartition(max(1, tasks)).mapInPandas(_compare_blocks, "word string, n_near long, near_n long, near string")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best")).select(
        "word", "n_near", (-F.col("best.rank")).alias("near_n"), F.col("best.near").alias("near"))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the chain of forms that begins at each word ends."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "word-roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return roots


def spelling_variants(docs: DataFrame, min_letters: int = 6, min_count: int = 5, times_as_frequent: int = 5,
                      letter_groups: int = LETTER_GROUPS, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for every word of the texts that is long and frequent enough.

    Words are runs of Latin letters, with A-Z as a-z, and occur `n` times.
    `n_near` counts the other words that are one inserted, deleted or replaced
    letter away. The most frequent of these (the first in code-point order, of
    equals) is the word's `form` if it is at least `times_as_frequent` times as
    frequent; otherwise the form and `form_n` are null. `root` is reached by
    going from form to form, and is the word itself if it has none. Null and
    empty texts have no words, repeated rows count again, and an empty table
    gives an empty result. Other columns are ignored.
    """
    words = stored(word_counts(docs).where(f"char_length(word) >= {min_letters} and n >= {min_count}"), "words")
    near = _near_words(words, letter_groups, block_words)
    frequent = F.col("near_n") >= times_as_frequent * F.col("n")
    judged = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(frequent, F.col("near")).alias("form"), F.when(frequent, F.col("near_n")).alias("form_n")), "word-forms")
    return judged.join(_roots(judged.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

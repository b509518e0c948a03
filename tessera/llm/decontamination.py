"""Documents that contain a benchmark item, up to a few edits.

Pigeonhole: an item that may differ by k edits is split into k + 1 pieces. At
least one piece must stand unchanged in any passage within k edits. One
automaton finds the exact hits of all pieces in a single pass over a text, and
the passage around each hit is verified by Myers' bit-parallel edit distance.
An item too short for any edit is a single piece, and its hits must be whole words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, reduce

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDIT_PERCENT = 8
BLOCK_CHARS = 4_000_000


def normalized(text: str | None) -> str:
    """Lower case, with every run of white space as one space."""
    return " ".join(text.lower().split()) if text else ""


def best_distance(pattern: str, text: str) -> int:
    """Smallest edit distance between `pattern` and any substring of `text`."""
    size = len(pattern)
    last, full = 1 << (size - 1), (1 << size) - 1
    places: dict[str, int] = defaultdict(int)
    for k, char in enumerate(pattern):
        places[char] |= 1 << k
    up, down, score = full, 0, size
    best = score
    for char in text:
        equal = places.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(rise & last) - bool(fall & last)
        best = min(best, score)
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(diagonal | rise)), rise & diagonal
    return best


def stands_alone(text: str, start: int, end: int) -> bool:
    """True if the stretch doesn't begin or end inside a word."""
    return not any(0 < k < len(text) and text[k - 1].isalnum() and text[k].isalnum() for k in (start, end))


class ItemFinder:
    """Finds items in texts within `edit_percent` percent of the item's length."""

    def __init__(self, items: tuple[tuple[int, str], ...], edit_percent: int):
        self.items = [(item_id, text, len(text) * edit_percent // 100) for item_id, text in items]
        pieces: dict[str, list[tuple[int, int]]] = defaultdict(list)
        for index, (_, text, edits) in enumerate(self.items):
            cuts = [len(text) * k // (edits + 1) for k in range(edits + 2)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                pieces[text[start:end]].append((index, start))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def find(self, text: str) -> dict[int, int]:
        """Item ids that stand in a normalized text, with their smallest edit distance."""
        starts: dict[int, set[int]] = defaultdict(set)
        for end, (length, places) in self.automaton.iter(text):
            for index, offset in places:
                starts[index].add(end - length + 1 - offset)
        found: dict[int, int] = {}
        for index, at in starts.items():
            item_id, item, edits = self.items[index]
            if not edits:
                if any(stands_alone(text, start, start + len(item)) for start in at):
                    found[item_id] = 0
                continue
            best, checked = edits + 1, -1
            for start in [] if item in text else sorted(at):
                # Starts within one verified stretch need no second look.
                if start + len(item) + edits > checked:
                    checked = start + len(item) + 3 * edits
                    best = min(best, best_distance(item, text[max(0, start - edits):checked]))
            best = 0 if item in text else best
            if best <= edits:
                found[item_id] = min(best, found.get(item_id, best))
        return found


@lru_cache(maxsize=4)
def _finder(items: tuple[tuple[int, str], ...], edit_percent: int) -> ItemFinder:
    return ItemFinder(items, edit_percent)


def _item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[tuple[tuple[int, str], ...]]:
    """The items in blocks of bounded size; each block is sent to all tasks."""
    block, chars = [], 0
    items = benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("item_id is not null and text is not null").distinct()
    for item_id, text in items.toLocalIterator():
        text = normalized(text)
        if not text:
            continue
        if block and chars + len(text) > block_chars:
            yield tuple(sorted(block))
            block, chars = [], 0
        block.append((item_id, text))
        chars += len(text)
    yield tuple(sorted(block))


def contaminated_documents(docs: DataFrame, benchmark: DataFrame, edit_percent: int = EDIT_PERCENT,
                           block_chars: int = BLOCK_CHARS) -> DataFrame:
    """(doc_id, item_id, edits) for every benchmark item that stands in a document.

    Case and the kind of white space don't count. An item may differ by
    `edit_percent` percent of its characters, rounded down. Items too short
    for one edit are found where they stand unchanged as whole words; leave
    out of `benchmark` what is too common to prove a leak. Null and blank
    items and rows without a doc_id are left out. Null texts contain nothing.
    Rows that share a doc_id count together: each item is reported
    once, with its fewest edits. Whatever the benchmark's size, only blocks of
    `block_chars` characters are sent to the tasks, each for a pass of its own.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")

    def passes(items: tuple[tuple[int, str], ...]) -> DataFrame:
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = _finder(items, edit_percent)
            for batch in batches:
                yield pd.DataFrame([(doc_id, item_id, edits) for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True)
                                    for item_id, edits in finder.find(normalized(text)).items()],
                                   columns=["doc_id", "item_id", "edits"])
        return texts.mapInPandas(run if items else lambda batches: iter(()), "doc_id long, item_id long, edits int")

    found = reduce(DataFrame.unionByName, map(passes, _item_blocks(benchmark, block_chars)))
    return found.groupBy("doc_id", "item_id").agg(F.min("edits").alias("edits"))


def without_benchmark_leaks(docs: DataFrame, benchmark: DataFrame, **settings) -> DataFrame:
    """The documents in which no benchmark item stands; rows without a doc_id stay."""
    leaks = contaminated_documents(docs, benchmark, **settings).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that stand in documents, with the number of edits between them."""
    return contaminated_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"),
                                  spark.read.parquet(f"{sf_dir}/benchmark.parquet"))

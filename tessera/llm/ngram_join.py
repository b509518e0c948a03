"""Near-duplicate documents by an exact Jaccard join over word n-grams.

Vertical partitioning. Every document is the set of its word n-grams, in one
global order by hash. That order is cut into fragments, and each fragment sees
its part of every document. There it counts in how many documents each n-gram
occurs, and later the partial overlap of candidate pairs; sums over the
fragments give each document's size and each pair's exact overlap.

Candidates. An n-gram held by one document alone can't be part of an overlap,
so only documents that share enough of their n-grams go on. Among those, two
similar sets must share an n-gram among the rarest few of both (the prefix of
the set). In each such bucket all documents are first compared with one pivot
only. Documents that this links need no further comparison with each other, so
a group of near copies costs links in proportion to its size. What remains are
the pairs across different components, which are all compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.fragments import PACKED_SCHEMA, RETURNED_SCHEMA, TEXT_BYTES_PER_FRAGMENT, Bucket, Fragment, fragment_count, pack
from tessera.llm.memory import release_memory, releasing
from tessera.llm.tables import stored
from tessera.llm.words import RunHasher, words_of

PIVOT_ROUNDS = 6
SKETCH_BITS = 512
SLICES = 4
_UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def ngram_set(text: str | None, words_per_ngram: int) -> np.ndarray:
    """Sorted distinct hashes of a text's word n-grams; A-Z count as a-z.

    A text with fewer words gives its whole sequence as one n-gram, a text
    without words the empty set.
    """
    hasher = RunHasher(words_of(text.translate(_UPPER) if text else None))
    return np.unique(hasher.runs(min(words_per_ngram, hasher.n_words))) if hasher.n_words else np.empty(0, np.uint64)


def _pack_sets(words_per_ngram: int, fragments: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield from pack(((doc_id, ngram_set(text, words_per_ngram)) for docs in batches
                         for doc_id, text in zip(docs["doc_id"], docs["text"], strict=True)), fragments)
    return run


def _find_shared(fragments: int):
    """Each document's n-grams in a fragment that other documents hold too.

    Their note is the document frequency on a logarithmic scale.
    """
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        release_memory()
        part = Fragment(rows, merge=True)
        order, runs = part.by_key()
        holders = np.diff(np.append(runs, len(order)))
        spread = np.empty(len(order), np.uint8)
        spread[order] = np.repeat(np.round(4 * np.log2(holders)).astype(np.uint8), holders)
        return part.send_back(spread > 0, fragments, spread)
    return run


def _sketch(ngrams: np.ndarray) -> np.ndarray:
    """Parity of the n-grams in each of SKETCH_BITS groups; two sketches differ in no more bits than the sets in n-grams."""
    odd = np.bincount((ngrams % np.uint64(SKETCH_BITS)).astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _profile(min_percent: int):
    """Each document's size; if it shares enough n-grams, also those, their digest and their prefix."""
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        release_memory()
        bucket, out = Bucket(rows), []
        for k, (doc_id, size, n_shared) in enumerate(zip(bucket.ids.tolist(), bucket.sizes.tolist(), bucket.kept.tolist(), strict=True)):
            if 100 * n_shared < min_percent * size:
                out.append((doc_id, size, None, None, None, None, None))
                continue
            own = slice(bucket.bounds[k], bucket.bounds[k + 1])
            ngrams = bucket.keys[own]
            # n-grams of this document alone come first in the order and can't match.
            length = size - -(-min_percent * size // 100) + 1 - (size - n_shared)
            first = ngrams[np.lexsort((ngrams, bucket.notes[own]))[:length]].view(np.int64)
            # A document with n-grams of its own equals no other one.
            alone = b"" if n_shared == size else doc_id.to_bytes(8, "little", signed=True)
            out.append((doc_id, size, hashlib.blake2b(ngrams.tobytes(), key=alone, digest_size=16).digest(), n_shared, _sketch(ngrams),
                        [(ngram, n_shared - k) for k, ngram in enumerate(first.tolist())], ngrams.tobytes()))
        return pd.DataFrame(out, columns=["doc_id", "n_ngrams", "digest", "n_shared", "sketch", "prefix", "ngrams"])
    return run


def _split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The shared n-grams of documents, one row for each slice of the global order."""
    for docs in batches:
        rows = []
        for doc_id, packed in zip(docs["doc_id"], docs["ngrams"], strict=True):
            ngrams = np.frombuffer(packed, np.uint64)
            slices = (ngrams % np.uint64(SLICES)).astype(np.int64)
            rows.extend((doc_id, k, ngrams[slices == k].view(np.int64)) for k in range(SLICES))
        yield pd.DataFrame(rows, columns=["doc_id", "slice", "keys"])


def _linked(pairs: DataFrame, parts: DataFrame, min_percent: int) -> DataFrame:
    """The pairs (a, b, size_a, size_b) whose summed overlap reaches the threshold."""
    left = parts.select(F.col("doc_id").alias("a"), "slice", F.col("keys").alias("keys_a"))
    right = parts.select(F.col("doc_id").alias("b"), "slice", F.col("keys").alias("keys_b"))
    overlap = (pairs.join(left, "a").join(right, ["b", "slice"])
               .withColumn("part", F.size(F.array_intersect("keys_a", "keys_b")))
               .groupBy("a", "b", "size_a", "size_b").agg(F.sum("part").alias("both")))
    return overlap.where(F.expr(f"100 * both >= {min_percent} * (size_a + size_b - both)")).select("a", "b")


def _pairs(left: DataFrame, right: DataFrame, on: list[str], min_percent: int, also: str = "true") -> DataFrame:
    """Distinct pairs of two differently labelled documents in a bucket that can be similar enough.

    In the first bucket that two documents share, their overlap is at most what
    is left of either set from there on (`rest`).
    """
    both = left.alias("l").join(right.alias("r"), on).where(F.expr(
        f"l.label <> r.label and {100 + min_percent} * least(l.rest, r.rest) >= {min_percent} * (l.n + r.n) and {also}"))
    first = F.expr("l.doc_id < r.doc_id")
    return both.select(*(F.when(first, F.col(x)).otherwise(F.col(y)).alias(name) for x, y, name in (
        ("l.doc_id", "r.doc_id", "a"), ("r.doc_id", "l.doc_id", "b"), ("l.n", "r.n", "size_a"), ("r.n", "l.n", "size_b")))).distinct()


def near_duplicate_groups(docs: DataFrame, words_per_ngram: int = 5, min_percent: int = 75,
                          text_bytes_per_fragment: int = TEXT_BYTES_PER_FRAGMENT) -> DataFrame:
    """(doc_id, n_ngrams, component_id) for every document with a doc_id.

    Two documents link if their n-gram sets have a Jaccard similarity of
    `min_percent` percent or more. `component_id` is the smallest doc_id
    reachable by links, the document's own if it has none. Null or blank texts
    have no n-grams and link with nothing. Rows without a doc_id are left out.
    Rows that share a doc_id count as one document that holds the n-grams of
    all of them. Other columns are ignored, and an empty table gives an empty
    result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    fragments = fragment_count(docs, text_bytes=text_bytes_per_fragment)
    packed = docs.mapInPandas(releasing(_pack_sets(words_per_ngram, fragments)), PACKED_SCHEMA)
    returned = packed.groupBy("fragment").applyInPandas(_find_shared(fragments), RETURNED_SCHEMA)
    sets = stored(returned.groupBy("bucket").applyInPandas(
        _profile(min_percent), "doc_id long, n_ngrams long, digest binary, n_shared long, sketch array<long>, prefix array<struct<ngram: long, rest: long>>, ngrams binary"), "ngram-sets")

    # Documents with equal sets form one class, and its smallest document stands for it.
    profiles = sets.where("digest is not null")
    classes = profiles.groupBy("digest").agg(F.min("doc_id").alias("first"))
    members = profiles.select("doc_id", "digest").join(classes, "digest").select("doc_id", "first")
    heads = profiles.join(classes.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    buckets = heads.select("doc_id", F.col("n_ngrams").alias("n"), F.inline("prefix"))
    held = buckets.groupBy("ngram").agg(F.count("*").alias("docs")).where("docs > 1")
    buckets = stored(buckets.join(held.select("ngram"), "ngram", "left_semi"), "ngram-buckets")
    parts = stored(heads.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "ngrams").mapInPandas(
        releasing(_split), "doc_id long, slice int, keys array<long>"), "ngram-parts")

    links, labels = None, None
    for turn in range(PIVOT_ROUNDS + 1):
        if labels is None:
            labelled = buckets.withColumn("label", F.col("doc_id"))
        else:
            labelled = buckets.join(labels, buckets["doc_id"] == labels["id"], "left").select(
                buckets["*"], F.coalesce("component", "doc_id").alias("label"))
        if turn < PIVOT_ROUNDS:
            rank = F.xxhash64("doc_id", F.lit(turn))
            pivots = labelled.groupBy("ngram").agg(F.min(F.struct(rank.alias("rank"), "doc_id", "n", "rest", "label")).alias("p")).select("ngram", "p.*")
            pairs = _pairs(labelled, pivots, ["ngram"], min_percent)
        else:
            # Buckets whose documents are all connected already need no more comparisons.
            open_buckets = labelled.groupBy("ngram").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high")
            sketches = heads.select("doc_id", (F.col("n_ngrams") - F.col("n_shared")).alias("alone"), "sketch")
            labelled = stored(labelled.join(open_buckets.select("ngram"), "ngram", "left_semi").join(sketches, "doc_id"), "ngram-labels")
            reach = F.expr(f"max({100 + min_percent} * rest - {min_percent} * n)").alias("reach")
            in_bucket = labelled.groupBy("ngram", "label").agg(reach, F.min("n").alias("n"), F.count("*").alias("docs"))
            across = in_bucket.alias("x").join(in_bucket.alias("y"), "ngram").where(
                # The component with fewer documents in the bucket is laid out first.
                "struct(x.docs, x.label) < struct(y.docs, y.label)").where(f"x.reach >= {min_percent} * y.n and y.reach >= {min_percent} * x.n").select(
                "ngram", F.col("x.label").alias("label"), F.col("y.label").alias("other"))
            differing = " + ".join(f"bit_count(l.sketch[{k}] ^ r.sketch[{k}])" for k in range(SKETCH_BITS // 64))
            pairs = _pairs(labelled.join(across, ["ngram", "label"]), labelled.withColumn("other", F.col("label")), ["ngram", "other"], min_percent,
                           f"{100 + min_percent} * (l.alone + r.alone + {differing}) <= {100 - min_percent} * (l.n + r.n)")
        found = stored(_linked(pairs, parts, min_percent), "ngram-links")
        links = found if links is None else links.unionByName(found)
        labels = connected_components(links)

    grouped = members.join(labels, members["first"] == labels["id"], "left").select(
        "doc_id", F.coalesce("component", "first").alias("component_id"))
    return (docs.select("doc_id").distinct().join(sets.select("doc_id", "n_ngrams"), "doc_id", "left")
            .join(grouped, "doc_id", "left")
            .select("doc_id", F.coalesce("n_ngrams", F.lit(0).cast("long")).alias("n_ngrams"),
                    F.coalesce("component_id", "doc_id").alias("component_id")))


def keep_one_per_group(docs: DataFrame, **settings) -> DataFrame:
    """The documents without near-duplicates before them: one stays of each group.

    Rows without a doc_id can't be judged and stay.
    """
    groups = near_duplicate_groups(docs, **settings)
    surplus = groups.where("doc_id <> component_id").select("doc_id")
    return docs.join(surplus, "doc_id", "left_anti").select(*docs.columns)


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the documents table: five-word n-grams, similarity 0.75 or more."""
    groups = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.col("n_ngrams").alias("n_shingles"), "component_id")

"""URL rules by host and path, matched through a cascade of Bloom filters.

A rule's key is its host and path as one string. The corpus can only ask for
keys that occur in it: the endings of its hosts with the beginnings of its
paths. Over that complete universe of keys, a first Bloom filter encodes the
listed keys, a second one the keys that the first lets through wrongly, a third
the listed keys that the second catches wrongly, and so on until no error is
left. Every key of the corpus then gets an exact answer from a few bits,
without a join. The filters' size depends on the number of rules, not on the
corpus, and everything runs as built-in column expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import stored

PAGE_RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


class Bloom(NamedTuple):
    """A Bloom filter as 64-bit words; `seed` keeps the levels independent."""

    words: list[int]
    hashes: int
    seed: int

    def holds(self, key: Column) -> Column:
        # One string is handed over much faster than a value for each word; it is turned into an array once, while planning.
        words = F.split(F.lit(",".join(map(str, self.words))), ",").cast("array<long>")
        found = F.lit(True)
        for bit in _bits(key, len(self.words), self.hashes, self.seed):
            found = found & (F.getbit(F.get(words, (bit / 64).cast("int")), (bit % 64).cast("int")) == 1)
        return found


def _bits(key: Column, words: int, hashes: int, seed: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(seed * 64 + k)), F.lit(64 * words)) for k in range(hashes)]


def _build(keys: DataFrame, count: int, bits_per_key: float, seed: int) -> Bloom:
    words, hashes = max(1, math.ceil(count * bits_per_key / 64)), max(1, round(bits_per_key * math.log(2)))
    set_bits = keys.select(F.explode(F.array(*_bits(F.col("key"), words, hashes, seed))).alias("bit"))
    found = set_bits.groupBy((F.col("bit") / 64).cast("int").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("bits")).collect()
    values = [0] * words
    for word, bits in found:
        values[word] = bits
    return Bloom(values, hashes, seed)


def bloom_cascade(listed: DataFrame, universe: DataFrame) -> list[Bloom]:
    """Filters that tell the listed keys from all others in the universe, both tables of distinct `key`."""
    inside, outside = listed, universe
    n_inside, n_outside, levels = inside.count(), outside.count(), []
    while n_inside:
        # Sized so that the errors of this level are about as few as its keys.
        level = _build(inside, n_inside, max(2.0, 1.44 * math.log2(1 + n_outside / n_inside)), len(levels))
        levels.append(level)
        passed = outside.where(level.holds(F.col("key")))
        # The universe has listed keys too; they are told apart among the few keys that pass its first filter.
        wrong = stored(passed if len(levels) > 1 else passed.join(listed, "key", "left_anti"), "url-keys")
        inside, outside, n_inside, n_outside = wrong, inside, wrong.count(), n_inside
    return levels


def is_listed(key: Column, levels: list[Bloom]) -> Column:
    """Exact membership of a key that belongs to the cascade's universe."""
    found = F.lit(False)
    for level in reversed(levels):
        found = level.holds(key) & ~found
    return found


def host_of(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; empty without `://`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """Keys that a rule of one of the shapes (labels in the host, characters in the path) could have, longest first."""
    keys = [F.when((F.size(F.split(host, r"\.")) >= labels) & (F.length(path) >= chars),
                   F.concat(F.substring_index(host, ".", -labels), F.substring(path, 1, chars))) for labels, chars in shapes]
    return F.reverse(F.array_sort(F.transform(F.array_compact(F.array(*keys)), lambda key: F.struct(F.length(key).alias("size"), key.alias("key")))))


def judge_urls(pages: DataFrame, rules: Iterable[tuple[str, str, str]], default: str = "allow") -> DataFrame:
    """(page_id, host, path, rule, verdict) for every row of (page_id, url).

    `rules` are (host, path, verdict) with verdict allow or block. A rule fits
    its host and all subdomains if the url's path starts with the rule's path.
    The longest fitting rule decides; of two equal rules, block does. Urls that
    no rule fits get a null rule and the default verdict, and so do null urls
    and urls without `://`, whose host and path are empty. Null or repeated
    page_ids are kept, every row on its own; other columns are ignored. Any number
    of rules that the caller can hold will do: a filter takes a few bits a rule.
    """
    rules = sorted(set(rules))
    urls = pages.select("page_id", host_of(F.col("url").cast("string")).alias("host"), path_of(F.col("url").cast("string")).alias("path"))
    if not rules:
        return urls.select("*", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    shapes = sorted({(host.count(".") + 1, len(path)) for host, path, _ in rules})
    keyed = urls.withColumn("keys", _keys(F.col("host"), F.col("path"), shapes))
    universe = stored(keyed.select(F.explode("keys.key").alias("key")).distinct(), "url-universe")
    verdicts = {}
    for verdict in ("block", "allow"):
        own = [host + path for host, path, given in rules if given == verdict]
        listed = pages.sparkSession.range(1).select(F.explode(F.from_json(F.lit(json.dumps(own)), "array<string>")).alias("key")).distinct()
        # Written once, so that the plans of the cascade don't carry all rules.
        verdicts[verdict] = bloom_cascade(stored(listed, "url-rules"), universe)
    judged = F.transform("keys", lambda key: F.struct(key["key"].alias("rule"), F.when(is_listed(key["key"], verdicts["block"]), "block").when(
        is_listed(key["key"], verdicts["allow"]), "allow").alias("verdict")))
    longest = keyed.withColumn("found", F.get(F.filter(judged, lambda key: key["verdict"].isNotNull()), F.lit(0)))
    return longest.select("page_id", "host", "path", "found.rule", F.coalesce("found.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule and verdict for the url of every page."""
    return judge_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), PAGE_RULES)

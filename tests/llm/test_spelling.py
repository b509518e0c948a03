"""Spelling variants against a plain search for words one letter apart. All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

from tessera.llm.spelling import near_pairs, spelling_variants


def one_apart(a: str, b: str) -> bool:
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    long, short = (a, b) if len(a) > len(b) else (b, a)
    return any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def plain_variants(texts: list[str | None], letters: int, least: int, times: int) -> set[tuple]:
    counts = Counter("".join(c.lower() if c.isascii() else c for c in run) for text in texts for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    words = {w: n for w, n in counts.items() if len(w) >= letters and n >= least}
    near = {w: [v for v in words if one_apart(v, w)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v), default=None) for w in words}
    form = {w: v if v and words[v] >= times * words[w] else None for w, v in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word
    return {(w, form[w], root(w), n, len(near[w]), words.get(form[w])) for w, n in words.items()}


def texts_with_slips(rng: random.Random) -> list[str | None]:
    stems = ["".join(rng.choice("abcdeéñ") for _ in range(rng.randrange(5, 10))) for _ in range(60)]
    texts: list[str | None] = [None, "", " 12 ", "Éclairs éclairs ÉCLAIRS", "a" * 5000 + " " + "a" * 4999]
    for _ in range(40):
        words = []
        for _ in range(100):
            word = stems[min(int(rng.expovariate(0.1)), 59)]
            place = rng.randrange(len(word))
            words.append(rng.choice([word] * 9 + [word.upper(), word[:place] + word[place + 1:], word[:place] + "b" + word[place:], word[:place] + "c" + word[place + 1:]]))
        texts.append(rng.choice(" -\n").join(words))
    # A chain of forms: each word is rarer than the next one.
    return [*texts, "chainaa " * 1, "chainab " * 5, "chainbb " * 25, "chaincbb " * 125] * 2


def test_variants_equal_plain_search(spark):
    texts = texts_with_slips(random.Random(2))
    docs = spark.createDataFrame([(t, k, "x") for k, t in enumerate(texts)], "text string, n int, word string")
    expected = plain_variants(texts, 4, 2, 3)
    assert any(root not in (word, form) for word, form, root, *_ in expected)
    for settings in ({}, {"letter_groups": 2, "block_words": 7}):
        assert {tuple(r) for r in spelling_variants(docs, 4, 2, 3, **settings).collect()} == expected


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []
    assert spelling_variants(spark.createDataFrame([(None,), ("one two",)], "text string")).collect() == []


def test_near_pairs():
    words = ["abcd", "abdc", "abc", "abcde", "xabcd", "abcc", "bcda", "ab"]
    a, b = near_pairs(words, words)
    assert {(words[i], words[j]) for i, j in zip(a, b, strict=True)} == {(x, y) for x in words for y in words if one_apart(x, y)}

"""Tokeniser fertility against plain counts. All texts are made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pytest

from tessera.llm import fertility

COMMON = "the and of to in is that for with on as are this was have from or by not but what all were when we there can an your which".split()


@pytest.fixture(scope="module")
def ranks() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], fertility.RANK_FILE), "rb") as file:
        return file.read()


def plain_counts(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, again = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            again += line in seen
            seen.add(line)
    windows = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
    covered = {k + j for k in range(len(words) - 4) if windows[tuple(words[k:k + 5])] > 1 for j in range(5)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(covered)


def prose(rng: random.Random, count: int) -> str:
    return " ".join(rng.choice(COMMON) for _ in range(count))


def test_counts_and_verdicts(spark, ranks):
    rng = random.Random(1)
    texts = {k: prose(rng, rng.randrange(70, 120)) for k in range(60)}
    odd = {100: None, 101: "", 102: " \t\n ", 103: "a b c d e", 104: "one two three four five " * 4, 105: "x\nx \nx\n\n\ny #1\ny #1",
           106: "é ü \U0001f600 & <b>", 107: prose(rng, 30_000) + " a" * 40}
    noise = {200: " ".join("".join(rng.choice("qxzjkvw#%") for _ in range(9)) for _ in range(38)),
             201: " ".join("\U00012000\U00012345" for _ in range(4)) + " " + " ".join(chr(0x12000 + k) * 3 for k in range(10, 99))}
    rows = [(k, t, "en", 1) for k, t in {**texts, **odd, **noise}.items()] + [(0, texts[0], "en", 2), (None, texts[1], "en", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int")
    got = fertility.judge_documents(docs, ranks).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    for doc_id, text, _, _ in rows:
        r = by_id[doc_id]
        expected = plain_counts(text)
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected, doc_id
        assert r["base_failed"] == (expected[0] < 10 or 100 * expected[4] > 20 * expected[0])
        assert not (r["kept"] and r["base_failed"])
    assert all(by_id[k]["kept"] for k in texts)
    assert not any(by_id[k]["kept"] or by_id[k]["base_failed"] for k in noise)
    assert by_id[201]["byte_share"] > 0.5 > by_id[0]["byte_share"]


def test_groups_without_a_language(spark, ranks):
    docs = spark.createDataFrame([(1, "ordinary words", None), (2, "обычные слова word", None), (3, "12 34", None), (4, "x", "de-AT"), (5, "x", "other")],
                                 "doc_id long, text string, lang string")
    assert {r["doc_id"]: r["group"] for r in fertility.judge_documents(docs, ranks).collect()} == {1: "LATIN", 2: "CYRILLIC", 3: "", 4: "de", 5: "LATIN"}
    assert {r["group"] for r in fertility.judge_documents(docs.drop("lang"), ranks, language=None).collect()} == {"LATIN", "CYRILLIC", ""}


def test_empty_table(spark, ranks):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert fertility.judge_documents(docs, ranks).collect() == []


def test_job(spark, sf0001):
    got = fertility.document_fertility(spark, sf0001).collect()
    docs = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    assert {r["doc_id"]: tuple(r[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) for r in got} == {
        k: plain_counts(t) for k, t in docs.items()}

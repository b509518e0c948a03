"""Each training-data operator against a plain brute-force version, on small rows with odd cases.

All texts, urls and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from itertools import combinations

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import (byte_pairs, decontamination, embedding_dedup, language, ngram_join, quality, substring_dedup,
                         token_counts, toxicity, url_filter)
from tessera.llm.components import connected_components
from tessera.llm.labelled import held_out, sample_by_label, sample_evenly

DOCS = "doc_id long, text string, n_ngrams string, label string"


def words(rng: random.Random, count: int, size: int = 400) -> list[str]:
    return [f"w{rng.randrange(size)}" for _ in range(count)]


def table(spark, texts: dict[int | None, str | None] | list[tuple[int | None, str | None]]):
    """Documents with extra columns whose names the operators use themselves."""
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return spark.createDataFrame([(i, t, "x", "y") for i, t in rows], DOCS)


def smallest_reachable(ids, links) -> dict[int, int]:
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            if low[a] != low[b]:
                low[a] = low[b] = min(low[a], low[b])
                changed = True
    return low


@pytest.fixture(scope="module")
def corpus() -> dict[int, str | None]:
    """Random texts with exact copies, a large family of near copies, shared passages and odd rows."""
    rng = random.Random(5)
    base, passage = words(rng, 90), words(rng, 60)
    texts: dict[int, str | None] = {0: None, 1: "", 2: " \n\t ", 3: "two words", 4: "Two  WORDS", 5: "É é", 6: "é é"}
    for k in range(10, 70):
        copy = list(base)
        for _ in range(rng.randrange(4)):
            copy[rng.randrange(90)] = f"new{rng.randrange(10 ** 6)}"
        texts[k] = " ".join(copy)
    for k in range(70, 110):
        own = words(rng, rng.randrange(1, 200))
        texts[k] = " ".join(own[:40] + passage[:rng.choice((49, 50, 60))] + own[40:]) if k % 3 == 0 else "\n".join(own)
    texts[200] = texts[100]
    texts[201] = " ".join(words(rng, 30_000, 10 ** 6))
    return texts


def test_ngram_join_equals_brute_force(spark, corpus):
    sets = {}
    for i, text in corpus.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()
    links = [(a, b) for a, b in combinations(corpus, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    low = smallest_reachable(corpus, links)
    docs = table(spark, [*corpus.items(), (70, corpus[70]), (None, "no id")])
    got = ngram_join.near_duplicate_groups(docs, text_bytes_per_fragment=40_000).collect()
    assert sorted(map(tuple, got)) == sorted((i, len(sets[i]), low[i]) for i in corpus)
    kept = ngram_join.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i in corpus if low[i] == i} | {None}


def test_repeated_passages_equal_brute_force(spark, corpus):
    first, expected = {}, {}
    for i, text in sorted(corpus.items()):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[k:k + 50]) for k in range(len(found) - 49)]
        gone = {k + j for k, w in enumerate(windows) if first.get(w, i) < i for j in range(50)}
        for w in windows:
            first.setdefault(w, i)
        expected[i] = (len(found), len(gone), [w for k, w in enumerate(found) if k not in gone])
    assert any(0 < n < size for size, n, _ in expected.values())
    docs = table(spark, [*corpus.items(), (None, corpus[10])])
    got = {r.row.doc_id: (r.cut.n_words, r.cut.n_removed, (r.cut.text or "").split())
           for r in substring_dedup.cut_repeated_passages(docs, text_bytes_per_fragment=40_000).collect()}
    assert got.pop(None)[1] == 0
    assert got == expected
    whole = {r.doc_id: r.text for r in substring_dedup.without_repeated_passages(docs).collect()}
    assert all(whole[i] == corpus[i] for i, (_, n, _) in expected.items() if not n)


def test_cover_reaches_every_difference():
    assert {(a - b) % substring_dedup.PERIOD for a in substring_dedup.COVER for b in substring_dedup.COVER} == set(range(substring_dedup.PERIOD))


ODD_TEXTS = [None, "", " ", "don't  stop\n\n now\t!", "<|endoftext|> a <|endoftext|>", "你好 мир ١٢٣ \x1c\x85 a", "it's'll x²½ é 　 z", "a" * 3000,
             "one two, 34 five!\n\n  six " * 9000]


def test_bpe_equals_the_library_and_round_trips(spark):
    ranks = byte_pairs.rank_file()
    encoding = byte_pairs._encoding(ranks)
    assert isinstance(encoding, tiktoken.Encoding)
    got = byte_pairs.encode_documents(table(spark, [(k, t) for k, t in enumerate(ODD_TEXTS)] + [(0, "again"), (None, "no id")]), ranks).collect()
    assert len(got) == len(ODD_TEXTS) + 2
    for row in (r for r in got if r.doc_id):
        text = ODD_TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.ids, "<u4").tolist() == encoding.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_token_counts_equal_the_library(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE), encoding="utf-8") as file:
        content = file.read()
    tokenizer = Tokenizer.from_str(content)
    got = token_counts.count_document_tokens(table(spark, list(enumerate(ODD_TEXTS))), content).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in got} == {
        k: (len((t or "").encode()), n := len(tokenizer.encode(t or "", add_special_tokens=False).ids), n > 1024) for k, t in enumerate(ODD_TEXTS)}


def test_edit_distance_equals_brute_force():
    rng = random.Random(1)
    for _ in range(500):
        pattern, text = ("".join(rng.choices("abc", k=rng.randint(low, 12))) for low in (1, 0))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(pattern, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert decontamination.best_distance(pattern, text) == min(row)


def test_benchmark_leaks(spark):
    item = "which of these rivers flows through the old town before it meets the northern sea"
    edited = item.replace("rivers", "river").replace("town", "towns")
    far = item.replace("rivers", "mountains").replace("town", "harbour")
    docs = table(spark, {1: f"x {item.upper()} y", 2: f"so:\n{edited}?", 3: far, 4: None, 5: "", 6: item[:40], None: item})
    benchmark = spark.createDataFrame([(7, item), (7, item), (8, None), (9, " "), (None, item)], "item_id long, text string")
    for block in (10, 10_000):
        assert sorted(map(tuple, decontamination.contaminated_documents(docs, benchmark, block_chars=block).collect())) == [(1, 7, 0), (2, 7, 2)]
    assert {r.doc_id for r in decontamination.without_benchmark_leaks(docs, benchmark).collect()} == {3, 4, 5, 6, None}
    assert decontamination.contaminated_documents(docs, benchmark.limit(0)).count() == 0


def test_short_benchmark_items_are_whole_words(spark):
    items = {1: "Oslo", 2: "42", 3: "why not?", 4: "what is the capital"}
    docs = {1: "in OSLO, not\tin Bergen", 2: "osloite 421", 3: "so why  not? (42)", 4: "what is a capital", 5: "why not", 6: "oslo", 7: "xoslo oslo"}
    got = decontamination.contaminated_documents(table(spark, docs), spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert sorted(map(tuple, got)) == [(1, 1, 0), (3, 2, 0), (3, 3, 0), (6, 1, 0), (7, 1, 0)]


def test_leak_search_equals_brute_force(spark):
    rng = random.Random(8)
    items = {k: "".join(rng.choices("abc ", k=rng.randint(13, 60))).strip() + "d" for k in range(30)}
    docs = {}
    for k in range(120):
        passage = list(items[k % 30])
        for _ in range(rng.randrange(7)):
            passage[rng.randrange(len(passage))] = rng.choice(["", "a", "bc"])
        docs[k] = "".join(rng.choices("abc ", k=30)) + "".join(passage) + "".join(rng.choices("abc ", k=30))
    items = {k: decontamination.normalized(t) for k, t in items.items()}
    want = {(d, i, edits) for d, text in docs.items() for i, item in items.items() if len(item) >= 13
            and (edits := decontamination.best_distance(item, decontamination.normalized(text))) <= len(item) * 8 // 100}
    got = decontamination.contaminated_documents(table(spark, docs), spark.createDataFrame(list(items.items()), "item_id long, text string"))
    assert {tuple(r) for r in got.collect() if len(items[r.item_id]) >= 13} == want and {e for *_, e in want} > {0, 1}


def test_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(6, 20))
    vectors = {k: (centres[k % 6] + rng.normal(size=20) * rng.choice([0.02, 0.2, 1.5])).tolist() for k in range(240)}
    vectors |= {300: vectors[0], 301: [2 * x for x in vectors[0]], 302: None, 303: [], 304: [0.0] * 20, 305: [float("nan")] * 20, 306: [None, 1.0], 307: [1.0]}
    usable = {k: np.array(v) for k, v in vectors.items() if k < 302}
    links = [(a, b) for a, b in combinations(usable, 2)
             if usable[a] @ usable[b] >= 0.9 * np.linalg.norm(usable[a]) * np.linalg.norm(usable[b])]
    low = smallest_reachable(vectors, links)
    count = {k: sum(k in pair for pair in links) for k in vectors}
    df = spark.createDataFrame([(k, v, "x") for k, v in [*vectors.items(), (5, vectors[5]), (None, vectors[5])]], "vec_id long, embedding array<double>, n_links string")
    got = {r.vec_id: r for r in embedding_dedup.near_duplicate_vectors(df).collect()}
    assert set(got) == set(vectors)
    assert all(got[k].n_links <= count[k] and got[k].kept == (got[k].component_id == k) for k in vectors)
    assert sum(r.n_links for r in got.values()) >= 0.95 * sum(count.values())
    assert sum(got[k].component_id == low[k] for k in vectors) >= 0.95 * len(vectors)


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK_ROWS", 16)
    vectors = np.random.default_rng(4).normal(size=(100, 32)) * 0.01 + 1
    got = embedding_dedup.near_duplicate_vectors(spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>"))
    assert {tuple(r) for r in got.select("n_links", "component_id").collect()} == {(99, 0)}


def test_url_rules(spark):
    rules = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("b.example.net", "/en/x", "block"), ("org", "/fr/", "allow")]
    urls = {1: "http://a.EXAMPLE.net/en/1?q=/", 2: "x://net", 3: "x://net/", 4: "https://b.example.net/en/xy#z", 5: "no scheme", 6: None, 7: "",
            8: "http://myexample.net/en/", 9: "http://Ä.org/fr/://", 10: "http://org/de/", 11: "://\nnet/a", 12: "http://a..net/?"}
    pages = spark.createDataFrame([(k, u, "x") for k, u in [*urls.items(), (3, urls[3]), (None, urls[3])]], "page_id long, url string, host string")
    got = {r.page_id: tuple(r)[1:] for r in url_filter.judge_urls(pages, rules).collect()}
    for k, url in urls.items():
        rest = url.split("://", 1)[1] if url and "://" in url else ""
        host = re.match(r"[^/?#]*", rest)[0]
        path = re.match(r"[^?#]*", rest[len(host):])[0]
        host = "".join(c.lower() if c.isascii() else c for c in host)
        fit = max(((len(h + p), h + p, v) for h, p, v in rules if f".{host}".endswith(f".{h}") and path.startswith(p)), default=(0, None, "allow"))
        assert got[k] == (host, path, *fit[1:]), url
    assert got[None] == got[3]
    assert {r.verdict for r in url_filter.judge_urls(pages, []).collect()} == {"allow"}


def test_more_than_a_hundred_thousand_url_rules(spark):
    rules = [(f"h{k}.example", "/", "block" if k % 3 else "allow") for k in range(120_000)]
    pages = spark.range(0, 240_000, 7).select(F.col("id").alias("page_id"), F.concat(F.lit("http://www.h"), "id", F.lit(".example/a")).alias("url"))
    k = F.col("page_id")
    right = F.when(k >= 120_000, F.col("rule").isNull() & (F.col("verdict") == "allow")).otherwise(
        (F.col("rule") == F.concat(F.lit("h"), k, F.lit(".example/"))) & (F.col("verdict") == F.when(k % 3 > 0, "block").otherwise("allow")))
    got = url_filter.judge_urls(pages, rules)
    assert got.where(right).count() == got.count() == pages.count()


def test_bloom_cascade_is_exact_for_many_keys(spark):
    keys = spark.range(5000).select(F.concat(F.lit("k"), F.col("id")).alias("key"))
    listed = keys.where("substring(key, 2) % 7 = 0")
    levels = url_filter.bloom_cascade(listed, keys)
    assert len(levels) > 1
    found = keys.where(url_filter.is_listed(F.col("key"), levels))
    assert found.exceptAll(listed).count() == 0 and found.count() == listed.count()


def test_languages_of_held_out_texts(spark):
    rng = random.Random(2)
    parts = {"aa": ["ka", "lo", "mi"], "bb": ["stra", "ung", "er"], "cc": ["жи", "во", "та"]}
    def text(lang: str, count: int = 60) -> str:
        return " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(count))
    samples = tuple((lang, text(lang, 400)) for lang in parts)
    texts = {k: text(list(parts)[k % 3]) for k in range(30)} | {90: None, 91: "", 92: "12 !?", 93: text("cc", 20_000)}
    got = {r.doc_id: r for r in language.identify_languages(table(spark, texts), samples).collect()}
    assert all(got[k].lang_pred == list(parts)[k % 3] for k in range(30)) and got[93].lang_pred == "cc"
    assert all(got[k].lang_pred == "und" and got[k].score == 0 for k in (90, 91, 92))
    assert all(0 <= r.score <= 1 for r in got.values())
    assert {r.lang_pred for r in language.identify_languages(table(spark, texts), ()).collect()} == {"und"}


def test_language_samples_hold_whole_texts(spark):
    texts = {1: "ka " * 500 + "end", 2: "lo", 3: "ka " * 5000, 4: None, 5: "mi"}
    learn = spark.createDataFrame([(1, "x"), (2, "x"), (3, "x"), (4, "x"), (5, "y"), (6, None)], "doc_id long, lang string")
    assert language.language_samples(table(spark, texts), learn, chars=2000) == (("x", texts[1] + "\nlo"), ("y", "mi"))


def test_phrases_are_longest_matches():
    sample, text = "abcabdabce", "abdabcexxabca"
    alphabet = language.Alphabet([sample])
    column = alphabet.encode(text)[:, None]
    model = language.LanguageModel((("x", sample),))
    phrases, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start:end + 1] in sample:
            end += 1
        phrases, start = phrases + 1, end
    assert model.phrases(column)[0, 0] == phrases


def labelled_examples(rng: random.Random, count: int) -> list[tuple[int, str]]:
    """Ordinary text, and text with invented rude words and much noise."""
    examples = []
    for k in range(count):
        text = words(rng, 60, 3000)
        if k % 3 == 0:
            for _ in range(8):
                text[rng.randrange(60)] = rng.choice(("grumblo", "snarkwit", "%%%###", "&&&$$$"))
        examples.append((int(k % 3 == 0), " ".join(text)))
    return examples


@pytest.mark.parametrize("kind", ["toxicity", "quality"])
def test_classifiers_on_held_out_texts(spark, kind):
    rng = random.Random(6)
    learn, judge = labelled_examples(rng, 600), labelled_examples(rng, 200)
    texts = {k: text for k, (_, text) in enumerate(judge)} | {900: None, 901: "", 902: "a" * 200_000}
    if kind == "toxicity":
        score = lambda examples: toxicity.score_toxicity(table(spark, texts), toxicity.fit_toxicity(examples))
    else:
        learn, judge = ([(1 - y, t) for y, t in rows] for rows in (learn, judge))
        score = lambda examples: quality.score_quality(table(spark, texts), quality.fit_quality(examples))
    got = {r.doc_id: r for r in score(learn).collect()}
    assert len(got) == len(texts) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    assert np.mean([got[k].predicted == y for k, (y, _) in enumerate(judge)]) > 0.9
    assert got[900].score == got[901].score
    assert score([]).count() == len(texts)


def test_samples_are_bounded_and_leave_out_held_rows(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), (F.col("id") % 10 == 0).cast("int").alias("toxic"))
    free = rows.where(~held_out(F.col("doc_id"), 3, 1))
    by_label = {r["label"]: r["count"] for r in sample_by_label(free, "toxic", 300).groupBy("label").count().collect()}
    assert all(200 < n < 400 for n in by_label.values()) and len(by_label) == 2
    assert 800 < sample_evenly(free, "toxic", 1000).count() < 1200


def test_components_across_tasks(spark, monkeypatch):
    from tessera.llm import components
    monkeypatch.setattr(components, "LINKS_PER_TASK", 30)
    rng = random.Random(9)
    links = [(k, k + 1) for k in range(0, 100)] + [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)] + [(5, 5)]
    df = spark.createDataFrame([*links, (None, 3)], "a long, b long")
    low = smallest_reachable({i for pair in links for i in pair}, links)
    assert dict(map(tuple, connected_components(df).collect())) == {i: c for i, c in low.items() if any(i in p and p[0] != p[1] for p in links)}


def test_empty_tables(spark):
    docs = table(spark, {1: "x"}).limit(0)
    assert ngram_join.near_duplicate_groups(docs).count() == 0
    assert substring_dedup.cut_repeated_passages(docs).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    assert embedding_dedup.near_duplicate_vectors(vectors).count() == 0
    assert hashlib.sha256(b"").hexdigest() == byte_pairs.encode_documents(table(spark, {1: None}), byte_pairs.rank_file()).select(F.sha2("ids", 256)).first()[0]

"""Language identification by cross-parsing entropy.

For every language, a suffix automaton holds all substrings of a sample of
labelled text. A text is parsed from left to right into phrases, each the
longest match with that sample. The better the sample fits, the fewer phrases
are needed: phrases times the bits of a position in the sample, per letter,
estimate the cross entropy. The language with the lowest estimate wins.

All texts of a batch are parsed at once, as columns of short stretches that
step through the automaton together.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.labelled import held_out, labelled_texts, sample_by_label

SAMPLE_ROWS = 40
SAMPLE_CHARS = 30_000
STRETCH = 256
PAD, OTHER_LETTER, GAP = 0, 1, 2
_COLUMNS = 16_384


class Alphabet:
    """Codes for characters: the sample's most common letters; all else is a gap or an unknown letter."""

    def __init__(self, texts: list[str], size: int = 125):
        counts = Counter(c for text in texts for c in text.lower() if c.isalpha() and ord(c) < 1 << 16)
        letters = [c for c, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:size]]
        self.size = len(letters) + 3
        self.codes = np.full(0x110000, GAP, np.uint8)
        self.codes[[k for k in range(0x110000) if chr(k).isalpha()]] = OTHER_LETTER
        for code, letter in enumerate(letters, 3):
            self.codes[ord(letter)] = code

    def encode(self, text: str) -> np.ndarray:
        """Codes of a text in lower case, with every run of non-letters as one gap."""
        codes = self.codes[np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), np.uint32)]
        repeat = np.zeros(len(codes), bool)
        repeat[1:] = (codes[1:] == GAP) & (codes[:-1] == GAP)
        return codes[~repeat]


def phrase_table(sample: np.ndarray, alphabet: int) -> np.ndarray:
    """The suffix automaton of a sample as a flat table over state and code.

    An entry is twice the next state's row offset, plus 1 if the code ends a
    phrase there and begins the next one.
    """
    follow, link, length = [{}], [-1], [0]
    last = 0
    for code in sample.tolist():
        new = len(follow)
        follow.append({})
        link.append(0)
        length.append(length[last] + 1)
        state = last
        while state != -1 and code not in follow[state]:
            follow[state][code] = new
            state = link[state]
        if state != -1:
            target = follow[state][code]
            if length[target] == length[state] + 1:
                link[new] = target
            else:
                copy = len(follow)
                follow.append(dict(follow[target]))
                link.append(link[target])
                length.append(length[state] + 1)
                while state != -1 and follow[state].get(code) == target:
                    follow[state][code] = copy
                    state = link[state]
                link[target] = link[new] = copy
        last = new
    # A letter that the sample lacks is a phrase of its own: the state after it ends one at every code.
    start = np.full(alphabet, 2 * len(follow) * alphabet + 1, np.int32)
    start[PAD] = 0
    for code, state in follow[0].items():
        start[code] = 2 * state * alphabet + 1
    table = np.tile(start, len(follow) + 1)
    for state, edges in enumerate(follow):
        for code, target in edges.items():
            table[state * alphabet + code] = 2 * target * alphabet
    return table


class LanguageModel:
    """Phrase tables of all languages, built from labelled samples."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.names = [name for name, _ in samples]
        self.alphabet = Alphabet([text for _, text in samples])
        parts = [self.alphabet.encode(text) for _, text in samples]
        self.tables = [phrase_table(part, self.alphabet.size) for part in parts]
        self.bits = np.array([np.log2(max(2, len(part))) for part in parts])

    def phrases(self, stretches: np.ndarray) -> np.ndarray:
        """Phrases of each column of codes, for each language."""
        counts = np.zeros((len(self.tables), stretches.shape[1]), np.int32)
        for table, count in zip(self.tables, counts, strict=True):
            for left in range(0, stretches.shape[1], _COLUMNS):
                part = stretches[:, left:left + _COLUMNS]
                state = np.zeros(part.shape[1], np.int32)
                for codes in part:
                    step = table.take(state + codes)
                    count[left:left + _COLUMNS] += step & 1
                    state = step >> 1
        return counts + 1

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        """Language (`und` without letters) and a score from 0 to 1 for each text."""
        codes = [self.alphabet.encode(text) if text else np.empty(0, np.uint8) for text in texts]
        known = [k for k, c in enumerate(codes) if self.names and (c != GAP).any()]
        name, score = np.full(len(texts), "und", object), np.zeros(len(texts))
        if known:
            sizes = np.array([-(-len(codes[k]) // STRETCH) for k in known])
            stretches = np.zeros((sizes.sum(), STRETCH), np.uint8)
            starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
            for k, start in zip(known, starts, strict=True):
                stretches[start:].reshape(-1)[:len(codes[k])] = codes[k]
            counts = np.add.reduceat(self.phrases(np.ascontiguousarray(stretches.T)), starts, axis=1)
            entropy = counts * self.bits[:, None] / [len(codes[k]) for k in known]
            order = np.sort(entropy, axis=0)
            name[known] = np.array(self.names, object)[entropy.argmin(axis=0)]
            score[known] = 1.0 if len(order) == 1 else 1 - order[0] / (order[0] + order[1])
        return pd.DataFrame({"lang_pred": name, "score": score})


@lru_cache(maxsize=2)
def _model(samples: tuple[tuple[str, str], ...]) -> LanguageModel:
    return LanguageModel(samples)


def language_samples(docs: DataFrame, learn: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> tuple[tuple[str, str], ...]:
    """The whole texts of about `rows` labelled documents per language, with at most `chars` characters together.

    `learn` holds (doc_id, lang). Where the texts have more characters, the longest documents are left out.
    """
    texts = defaultdict(list)
    for lang, text in labelled_texts(docs, sample_by_label(learn, "lang", rows), chars):
        texts[str(lang)].append(text)
    return tuple((lang, "\n".join(own)) for lang, own in sorted(texts.items()))


def identify_languages(docs: DataFrame, samples: tuple[tuple[str, str], ...]) -> DataFrame:
    """(doc_id, lang_pred, score) for every row, judged by its whole text.

    `lang_pred` is one of the sampled languages, or `und` if the text is null
    or has no letter. A tie goes to the first language by name. `score` is 0.5
    for a tie of the best two languages and grows with their distance; it is 0
    for `und`. Null or repeated doc_ids are kept, every row on its own, and
    other columns are ignored.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = _model(samples)
        for texts in batches:
            parts = [model.predict(texts.iloc[k:k + 1000].tolist()) for k in range(0, len(texts), 1000)]
            yield pd.concat(parts, ignore_index=True) if parts else model.predict([])
    found = docs.select("doc_id", predict(F.col("text").cast("string")).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of each document; a fifth of the documents is never learned from."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = held_out(F.col("doc_id"), 5, 0)
    samples = language_samples(docs, docs.where(~out).select("doc_id", "lang"))
    return identify_languages(docs, samples).select("doc_id", out.alias("held_out"), "lang_pred", "score")

"""Hard negatives against a full comparison of all rows. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tessera.llm import hard_negatives
from tessera.llm.hard_negatives import DimensionIndex, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def plain_mining(rows, every: int, positives: int, negatives: int, low: int) -> set[tuple]:
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = set()
    for anchor, (label, q) in usable.items():
        if anchor % every:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(q, v, strict=True)), i, own) for i, (own, v) in usable.items() if i != anchor and len(v) == len(q))
        for score, positive, _ in [r for r in ranked if r[2] == label][:positives]:
            fits = [r for r in ranked if r[2] != label and low * -score <= -100 * r[0] <= 100 * -score][:negatives]
            found |= {(anchor, positive, rank, r[1], -score, -r[0]) for rank, r in enumerate(fits, 1)}
    return found


def vectors(count: int, labels: int, dim: int, seed: int) -> list[tuple]:
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, dim))
    rows = []
    for i in range(count):
        v = centres[rng.integers(6)] + 0.4 * rng.normal(size=dim)
        rows.append((i, (v / np.linalg.norm(v)).round(2).tolist(), int(rng.integers(labels)), "x"))
    return rows


@pytest.mark.parametrize("labels", [2, 150])
def test_mining_equals_full_comparison(spark, labels, monkeypatch):
    monkeypatch.setattr(hard_negatives, "SHARD_ROWS", 70)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 20)
    rows = vectors(300, labels, 12, labels)
    rows += [(500 + k, rows[0][1], k % 2, "copy") for k in range(20)]
    rows += [(600, None, 1, ""), (610, [0.1] * 12, None, ""), (None, [0.1] * 12, 1, ""), (620, [None] + [0.1] * 11, 1, ""),
             (630, [float("nan")] * 12, 1, ""), (640, [float("inf")] * 12, 1, ""), (650, [0.0] * 12, 1, ""), (660, [], 1, ""), (661, [], 1, ""), (662, [], 0, ""),
             (670, [0.5, 0.5], 1, ""), (671, [0.4, 0.5], 1, ""), (672, [0.4, 0.4], 0, "")]
    got = mine_hard_negatives(spark.createDataFrame(rows + rows[:30], SCHEMA), "vec_id % 10 = 0", positives=3, negatives=4).collect()
    expected = plain_mining(rows, 10, 3, 4, 80)
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 20


def test_scores_too_large_for_doubles(spark):
    rows = [(i, [2.0 ** 22 + i * 0.01, 3.0 + i], i % 2, "") for i in range(12)]
    got = mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 3 = 0", 2, 3)
    assert {tuple(r) for r in got.collect()} == plain_mining(rows, 3, 2, 3, 80)


def test_no_rows(spark):
    assert mine_hard_negatives(spark.createDataFrame([], SCHEMA), "vec_id % 3 = 0").collect() == []
    assert mine_hard_negatives(spark.createDataFrame([(1, [0.5], 1, "")], SCHEMA), "vec_id = 0").collect() == []


def test_index_drops_rows_below_every_threshold():
    x = np.random.default_rng(3).normal(size=(500, 32)) * np.geomspace(10, 0.1, 32)
    index, q = DimensionIndex(x), x[:3]
    floors = np.square(q).sum(axis=1) * 0.7
    rows, scores = index.above(q, floors)
    full = q @ x.T
    assert len(rows) < 250
    assert set(rows) >= set(np.flatnonzero((full >= floors[:, None]).any(axis=0)))
    assert np.allclose(scores, full[:, rows])

"""Topic-model tables, the Gibbs kernels and the distributed fit.

The three-document corpus with V = 7 and K = 2 is small enough that counts,
theta, phi and weights are checked by hand, and the exact posterior was
found by enumerating all 2^15 assignments.
"""

from __future__ import annotations

import hashlib
import time
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tessera.operators.sampling import draw_from_weights
from tessera.plans import topics
from tests.compare import check_against_sql

DOCS = [(0, [1, 4, 3, 1, 0]), (1, [2, 6, 1, 5]), (2, [3, 1, 0, 1, 4, 6])]
FIXED_TOPICS = {0: [0] * 5, 1: [1] * 4, 2: [0] * 6}
V, K, ALPHA, BETA = 7, 2, 2.0, 0.5


def md5_uniform(seed, sweep, doc, pos):
    h = hashlib.md5(f"{seed}:{sweep}:{doc}:{pos}".encode()).hexdigest()
    return int(h[:13], 16) / 2 ** 52


@pytest.fixture
def fixed_state(spark):
    rows = [(d, ids, FIXED_TOPICS[d]) for d, ids in DOCS]
    return spark.createDataFrame(rows, "doc_id long, term_ids array<int>, topics array<int>")


def test_fixed_state_theta(spark, fixed_state):
    theta = {r.doc_id: r.theta for r in topics.doc_topics(fixed_state, K, ALPHA).collect()}
    assert theta[0] == pytest.approx([7 / 9, 2 / 9])
    assert theta[1] == pytest.approx([1 / 4, 3 / 4])
    assert theta[2] == pytest.approx([4 / 5, 1 / 5])


def test_theta_draws_every_topic_once(spark, sf0001):
    plan = topics.initial_doc_topics(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert "md5(" in plan and "filter(transform(" not in plan  # not drawn within the count of a topic


def test_fixed_state_phi(spark, fixed_state):
    vocab = spark.range(V).select(F.col("id").cast("int").alias("term_id"))
    phi = topics.topic_terms(topics.explode_state(fixed_state), vocab, K, V, BETA).collect()
    got = {(r.topic, r.term_id): r.phi for r in phi}
    want0 = [Fraction(x, 29) for x in [5, 9, 1, 5, 5, 1, 3]]
    want1 = [Fraction(x, 15) for x in [1, 3, 3, 1, 1, 3, 3]]
    for w in range(V):
        assert got[(0, w)] == pytest.approx(float(want0[w]))
        assert got[(1, w)] == pytest.approx(float(want1[w]))


def test_fixed_state_weights(spark, fixed_state):
    w = topics.token_weights(fixed_state, K, V, ALPHA, BETA)
    row = w.filter("doc_id = 0 AND pos = 0").first()
    assert row.weights == pytest.approx([7 / 36, 1 / 20])


def test_tokens_stay_in_place_for_the_counts_of_a_small_vocabulary(spark, fixed_state, monkeypatch):
    # A checkpointed table has no known size, as a large one has none below the limit for broadcasts.
    state, rows = fixed_state.localCheckpoint(), []
    for cells, joins in ((V * K, 0), (V * K - 1, 1)):
        monkeypatch.setattr(topics, "BROADCAST_CELLS", cells)
        weights = topics.token_weights(state, K, V, ALPHA, BETA)
        assert weights._jdf.queryExecution().sparkPlan().toString().count("SortMergeJoin") == joins
        rows.append(sorted(weights.collect()))
    assert rows[0] == rows[1]


def test_weights_match_brute_force(spark, fixed_state):
    got = {(r.doc_id, r.pos): r.weights
           for r in topics.token_weights(fixed_state, K, V, ALPHA, BETA).collect()}
    z = {d: list(FIXED_TOPICS[d]) for d, _ in DOCS}
    for d, ids in DOCS:
        for i, w in enumerate(ids):
            nwk = np.zeros((V, K))
            ndk = np.zeros(K)
            for d2, ids2 in DOCS:
                for j, w2 in enumerate(ids2):
                    if (d2, j) != (d, i):
                        nwk[w2, z[d2][j]] += 1
                        if d2 == d:
                            ndk[z[d2][j]] += 1
            nk = nwk.sum(axis=0)
            want = (nwk[w] + BETA) / (nk + V * BETA) * (ndk + ALPHA) / (len(ids) - 1 + K * ALPHA)
            assert got[(d, i)] == pytest.approx(list(want))


def test_draw_matches_brute_force(spark):
    rows = [([0.1, 0.0, 0.5, 0.4], 0.0), ([0.1, 0.0, 0.5, 0.4], 0.1), ([0.1, 0.0, 0.5, 0.4], 0.35),
            ([1.0, 2.0, 3.0], 0.999), ([2.0], 0.5), ([0.0, 1.0], 0.0)]
    df = spark.createDataFrame(rows, "w array<double>, u double")
    got = [r.k for r in df.select(draw_from_weights(F.col("w"), F.col("u")).alias("k")).collect()]
    want = []
    for w, u in rows:
        c = np.cumsum(w)
        want.append(int(np.argmax(c > u * c[-1])))
    assert got == want


def test_initial_state_follows_hash(spark):
    corpus = spark.createDataFrame(DOCS, "doc_id long, term_ids array<int>")
    state = {r.doc_id: r.topics for r in topics.initial_state(corpus, 10, 42).collect()}
    for d, ids in DOCS:
        assert state[d] == [int(md5_uniform(42, -1, d, i) * 10) for i in range(len(ids))]


def test_validation_reasons(spark):
    # Made-up documents covering each quarantine reason and repeats.
    rows = [(1, [0, 1]), (1, [0, 1]), (2, [0]), (2, [1]), (3, None), (3, None), (4, [0, 9]),
            (5, []), (6, None), (6, [1])]
    df = spark.createDataFrame(rows, "doc_id long, term_ids array<int>")
    result = topics.validate_corpus(df, vocab_size=5)
    clean = {r.doc_id: (r.term_ids, r.n_tokens) for r in result.clean.collect()}
    reasons = {r.doc_id: r.reason for r in result.quarantine.collect()}
    assert clean == {1: ([0, 1], 2), 5: ([], 0)}
    assert reasons == {2: "conflict", 3: "null", 4: "out_of_range", 6: "conflict"}


def test_count_levels_sum_to_tokens(spark, sf0001):
    counts = topics.initial_topic_counts(spark, sf0001)
    n = topics.init_topic_assignments(spark, sf0001).count()
    sums = {r.level: r.s for r in counts.groupBy("level").agg(F.sum("n").alias("s")).collect()}
    assert sums == {"term_topic": n, "doc_topic": n, "topic": n, "doc": n}


def test_draw_job_synchronous(spark, sf0001):
    draws = topics.weighted_topic_draw(spark, sf0001)
    weights = topics.initial_token_topic_weights(spark, sf0001)
    assert draws.count() * 10 == weights.count()
    assert draws.filter((F.col("new_topic") < 0) | (F.col("new_topic") > 9)).count() == 0


@pytest.mark.parametrize("job,sql", [
    (topics.validate_encoded_corpus, topics.VALIDATE_ENCODED_CORPUS_SQL),
    (topics.corpus_term_counts, topics.CORPUS_TERM_COUNTS_SQL),
    (topics.init_topic_assignments, topics.INIT_TOPIC_ASSIGNMENTS_SQL),
    (topics.topic_top_terms, topics.TOPIC_TOP_TERMS_SQL),
    (topics.initial_topic_counts, topics.INITIAL_TOPIC_COUNTS_SQL),
    (topics.encoded_corpus_quarantine, topics.ENCODED_CORPUS_QUARANTINE_SQL),
    (topics.initial_doc_topics, topics.INITIAL_DOC_TOPICS_SQL),
    (topics.doc_topic_arrays, topics.DOC_TOPIC_ARRAYS_SQL),
    (topics.topic_assignment_arrays, topics.TOPIC_ASSIGNMENT_ARRAYS_SQL),
    (topics.initial_topic_terms, topics.INITIAL_TOPIC_TERMS_SQL),
    (topics.topic_term_arrays, topics.TOPIC_TERM_ARRAYS_SQL),
], ids=lambda x: getattr(x, "__name__", "sql"))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_topic_tables_match_sql(spark, request, folder, job, sql):
    data_dir = request.getfixturevalue(folder)
    check_against_sql(job(spark, data_dir), sql, data_dir)


# Probability that two tokens share a topic under the exact posterior.
POSTERIOR_PAIRS = {((0, 0), (0, 3)): 0.7484, ((0, 0), (0, 1)): 0.5408,
                   ((0, 0), (1, 2)): 0.6820, ((0, 1), (2, 4)): 0.7255,
                   ((0, 4), (1, 0)): 0.4437}


def test_token_weights_match_sql(spark, sf0001):
    check_against_sql(topics.initial_token_topic_weights(spark, sf0001),
                      topics.INITIAL_TOKEN_TOPIC_WEIGHTS_SQL, sf0001)

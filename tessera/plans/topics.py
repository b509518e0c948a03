"""Topic-model tables: corpus validation, the hashed initial state, count
tables, Gibbs weights and draws, smoothed theta and phi, and views of a
stored model.

A document is one row (doc_id, term_ids, topics) with its topic
assignments in a parallel array, so everything per document (its counts,
theta, the weights of its tokens) is computed inside the row, with no
shuffle by document. Only the term-by-topic counts, whose size is bounded
by V * K, are aggregated across documents; they are joined to tokens by
term, and the K topic totals travel as a scalar.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.binding import bind
from tessera.functions.random import hashed_uniform
from tessera.operators.arrays import matrix_rows
from tessera.operators.sampling import draw_from_weights
from tessera.session import materialize
from tessera.sources.landing import read_table

DEFAULT_K = 10
DEFAULT_ALPHA = 2.0
DEFAULT_BETA = 0.5
DEFAULT_SEED = 42


@dataclass
class ValidatedCorpus:
    """Clean documents and the quarantine of rejected doc_ids."""
    clean: DataFrame
    quarantine: DataFrame

    def write(self, clean_path: str, quarantine_path: str, mode: str = "errorifexists") -> None:
        """Write the clean corpus and the quarantine; existing folders are
        replaced only with mode="overwrite"."""
        self.clean.write.mode(mode).parquet(clean_path)
        self.quarantine.write.mode(mode).parquet(quarantine_path)


def validate_corpus(docs: DataFrame, vocab_size: int) -> ValidatedCorpus:
    """One clean row per doc_id; conflicting, null and out-of-range
    documents go to the quarantine with a reason, checked in that order.

    A doc_id conflicts when its rows do not all hold the same list (null
    equal to null); exact repeated rows collapse.
    """
    per_doc = docs.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("term_ids").isNull()).alias("_nulls"),
        F.min("term_ids").alias("_lo"), F.max("term_ids").alias("_hi"))
    conflict = (((F.col("_nulls") > 0) & (F.col("_nulls") < F.col("_n")))
                | (F.col("_lo") != F.col("_hi")))
    out_of_range = F.exists("_lo", lambda x: (x < 0) | (x >= vocab_size))
    reason = (F.when(conflict, "conflict").when(F.col("_lo").isNull(), "null")
              .when(out_of_range, "out_of_range"))
    judged = per_doc.select("doc_id", F.col("_lo").alias("term_ids"), reason.alias("reason"))
    clean = judged.filter(F.col("reason").isNull()).select(
        "doc_id", "term_ids", F.size("term_ids").cast("int").alias("n_tokens"))
    quarantine = judged.filter(F.col("reason").isNotNull()).select("doc_id", "reason")
    return ValidatedCorpus(clean, quarantine)


def vocabulary_size(spark: SparkSession, data_dir: str) -> int:
    """V: the number of vocabulary rows (a model parameter, read once)."""
    return read_table(spark, data_dir, "vocabulary").count()


def clean_corpus(spark: SparkSession, data_dir: str, table: str = "encoded_docs") -> DataFrame:
    return validate_corpus(read_table(spark, data_dir, table),
                           vocabulary_size(spark, data_dir)).clean


def initial_state(clean: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """(doc_id, term_ids, topics): topic = floor(u(seed, -1, doc_id, pos) * K)."""
    topics = F.transform("term_ids", lambda _, i: F.floor(
        hashed_uniform(seed, -1, F.col("doc_id"), i) * k).cast("int"))
    return clean.select("doc_id", "term_ids", topics.alias("topics"))


def explode_state(state: DataFrame) -> DataFrame:
    """One row per token: (doc_id, pos, term_id, topic)."""
    z = F.arrays_zip(F.col("term_ids").alias("term_id"), F.col("topics").alias("topic"))
    return (state.select("doc_id", F.posexplode(z).alias("pos", "_t"))
            .select("doc_id", F.col("pos").cast("int").alias("pos"),
                    F.col("_t.term_id").alias("term_id"), F.col("_t.topic").alias("topic")))


def doc_topic_counts(topics: Column, k: int) -> Column:
    """Array of K counts of a document's topic array."""
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                       lambda t: F.size(F.filter(topics, lambda z: z == t)))


def term_topic_counts(tokens: DataFrame, k: int) -> DataFrame:
    """(term_id, counts array of K): tokens of each term per topic."""
    per_cell = tokens.groupBy("term_id", "topic").agg(F.count(F.lit(1)).alias("n"))
    return matrix_rows(per_cell, "term_id", "topic", "n", name="counts", width=k, fill=0)


def topic_totals(tokens: DataFrame, k: int) -> Column:
    """The K topic totals as an array-valued scalar subquery."""
    per_topic = tokens.groupBy("topic").agg(F.count(F.lit(1)).alias("n"))
    cells = F.map_from_entries(F.collect_list(F.struct("topic", "n")))
    dense = F.transform(F.sequence(F.lit(0), F.lit(k - 1)),
                        lambda t: F.coalesce(F.try_element_at(cells, t), F.lit(0)).cast("bigint"))
    return per_topic.agg(dense.alias("nk")).scalar()


def theta_of(counts: Column, n_tokens: Column, k: int, alpha: float) -> Column:
    """Smoothed topic mixture array: (n_dk + alpha) / (n_d + K alpha)."""
    return F.transform(counts, lambda c: (c + alpha) / (n_tokens + k * alpha))


def doc_topics(state: DataFrame, k: int, alpha: float) -> DataFrame:
    """(doc_id, theta array of K) for every document, empty ones included.

    The topics are bound once: Spark would else put the expression that draws
    them inside the count of every topic, and draw them anew for each.
    """
    theta = bind(F.col("topics"), lambda z: theta_of(doc_topic_counts(z, k), F.size(z), k, alpha))
    return state.select("doc_id", theta.alias("theta"))


def long_theta(theta_arrays: DataFrame) -> DataFrame:
    return (theta_arrays.select("doc_id", F.posexplode("theta").alias("topic", "theta"))
            .select("doc_id", F.col("topic").cast("int").alias("topic"), "theta"))


def topic_terms(tokens: DataFrame, vocab_ids: DataFrame, k: int, v: int,
                beta: float) -> DataFrame:
    """(topic, term_id, phi) over the whole vocabulary and every topic.

    The grid comes from exploding K topics per vocabulary row, so zero-count
    cells are present without a cross join.
    """
    counts = term_topic_counts(tokens, k)
    nk = topic_totals(tokens, k)
    grid = vocab_ids.select("term_id").join(counts, "term_id", "left")
    cells = grid.select("term_id", F.posexplode(
        F.coalesce("counts", F.array_repeat(F.lit(0), k))).alias("topic", "n"))
    phi = (F.col("n") + beta) / (F.get(nk, F.col("topic")) + v * beta)
    return cells.select(F.col("topic").cast("int").alias("topic"), "term_id", phi.alias("phi"))


# Up to this many cells, the counts of a vocabulary are sent to every task.
BROADCAST_CELLS = 1_000_000


def _token_context(state: DataFrame, k: int, v: int) -> DataFrame:
    """Tokens with their term's K counts, the K topic totals, and their
    document's K counts and length.

    The counts have at most V rows, but Spark estimates their size from the
    tokens. Unless told, it would shuffle every token to meet them.
    """
    tokens = explode_state(state)
    nwk = term_topic_counts(tokens, k)
    if v * k <= BROADCAST_CELLS:
        nwk = F.broadcast(nwk)
    nk = topic_totals(tokens, k)
    # Per-document counts are computed in their own projection: expressions
    # selected beside a generator are evaluated once per generated row.
    per_doc = state.select("doc_id", "term_ids", "topics",
                           doc_topic_counts(F.col("topics"), k).alias("ndk"),
                           F.size("topics").alias("nd"))
    z = F.arrays_zip(F.col("term_ids").alias("term_id"), F.col("topics").alias("topic"))
    exploded = (per_doc.select("doc_id", "ndk", "nd", F.posexplode(z).alias("pos", "_t"))
                .select("doc_id", F.col("pos").cast("int").alias("pos"),
                        F.col("_t.term_id").alias("term_id"), F.col("_t.topic").alias("topic"),
                        "ndk", "nd"))
    # Subqueries cannot sit inside a lambda, so the totals become a column.
    # A function of an array is evaluated in a step of its own. Tokens exploded, joined and
    # weighed in one generated method would make it too long for the JVM to compile.
    joined = exploded.join(nwk, "term_id").withColumn("counts", F.transform("counts", lambda n: n.cast("double")))
    return joined.withColumn("_nk", nk)


def _gibbs_weight(kk, k: int, v: int, alpha: float, beta: float) -> Column:
    """Weight of topic kk for a token of `_token_context`, the token left out."""
    own = F.when(F.col("topic") == kk, 1).otherwise(0)
    term_part = ((F.get(F.col("counts"), kk) - own + beta)
                 / (F.get(F.col("_nk"), kk) - own + v * beta))
    doc_part = (F.get(F.col("ndk"), kk) - own + alpha) / (F.col("nd") - 1 + k * alpha)
    return term_part * doc_part


def token_weights(state: DataFrame, k: int, v: int, alpha: float, beta: float) -> DataFrame:
    """(doc_id, pos, term_id, topic, weights array of K) per token, every
    count leaving the token itself out."""
    context = _token_context(state, k, v)
    return context.select("doc_id", "pos", "term_id", "topic", per_topic_array(
        lambda kk: _gibbs_weight(kk, k, v, alpha, beta), k).alias("weights"))


def token_weight_rows(state: DataFrame, k: int, v: int, alpha: float,
                      beta: float) -> DataFrame:
    """(doc_id, pos, topic, weight): one row per token and topic.

    The topic index is exploded first and each weight is plain arithmetic
    on it, which compiles with the stage; exploding a computed array of
    weights instead re-evaluates the array for every generated row.
    """
    context = _token_context(state, k, v).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("_k"))
    return context.select("doc_id", "pos", F.col("_k").cast("int").alias("topic"),
                          _gibbs_weight(F.col("_k"), k, v, alpha, beta).alias("weight"))


# Up to this many topics, per-topic arrays are written out as K literal-index
# expressions, which whole-stage codegen compiles; beyond it a lambda over
# the topic range keeps the expression small.
UNROLL_MAX_K = 64


def per_topic_array(fn, k: int) -> Column:
    """Array of fn(topic) for topics 0..K-1."""
    if k <= UNROLL_MAX_K:
        return F.array(*[fn(F.lit(t)) for t in range(k)])
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)), fn)


# -- jobs over a data folder ---------------------------------------------------

def _corpus_and_state(spark: SparkSession, data_dir: str, k: int, seed: int):
    clean = clean_corpus(spark, data_dir)
    return clean, initial_state(clean, k, seed)


def validate_encoded_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean training corpus: one row per valid document."""
    return clean_corpus(spark, data_dir)


def encoded_corpus_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected training doc_ids with the reason."""
    return validate_corpus(read_table(spark, data_dir, "encoded_docs"),
                           vocabulary_size(spark, data_dir)).quarantine


def corpus_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token and document frequency of every vocabulary term, zeros kept."""
    clean = clean_corpus(spark, data_dir)
    per_doc_term = (clean.select("doc_id", F.explode("term_ids").alias("term_id"))
                    .groupBy("term_id", "doc_id").agg(F.count(F.lit(1)).alias("_n")))
    per_term = per_doc_term.groupBy("term_id").agg(F.sum("_n").alias("n_tokens"),
                                                   F.count(F.lit(1)).alias("n_docs"))
    vocab = read_table(spark, data_dir, "vocabulary").select("term_id", "term")
    return vocab.join(per_term, "term_id", "left").select(
        "term_id", "term", F.coalesce("n_tokens", F.lit(0)).cast("bigint").alias("n_tokens"),
        F.coalesce("n_docs", F.lit(0)).cast("bigint").alias("n_docs"))


def init_topic_assignments(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """Every clean token with its hashed initial topic."""
    return explode_state(_corpus_and_state(spark, data_dir, k, seed)[1])


def initial_topic_counts(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """The four count tables of the initial state in one long table."""
    tokens = init_topic_assignments(spark, data_dir, k, seed)
    counted = tokens.groupingSets(
        [["term_id", "topic"], ["doc_id", "topic"], ["topic"], ["doc_id"]],
        "doc_id", "term_id", "topic").agg(F.count(F.lit(1)).alias("n"),
                                          F.grouping_id().alias("_g"))
    # grouping_id bits are (doc_id, term_id, topic), 1 where the column is
    # rolled up.
    level = (F.when(F.col("_g") == 4, "term_topic").when(F.col("_g") == 2, "doc_topic")
             .when(F.col("_g") == 6, "topic").when(F.col("_g") == 3, "doc"))
    return counted.select(level.alias("level"), "doc_id", "term_id", "topic", "n")


def initial_token_topic_weights(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                                alpha: float = DEFAULT_ALPHA, beta: float = DEFAULT_BETA,
                                seed: int = DEFAULT_SEED) -> DataFrame:
    """K weights per token under the initial state, token left out."""
    v = vocabulary_size(spark, data_dir)
    state = materialize(_corpus_and_state(spark, data_dir, k, seed)[1])
    return token_weight_rows(state, k, v, alpha, beta)


def weighted_topic_draw(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                        alpha: float = DEFAULT_ALPHA, beta: float = DEFAULT_BETA,
                        seed: int = DEFAULT_SEED) -> DataFrame:
    """One synchronous draw per token against the initial counts."""
    v = vocabulary_size(spark, data_dir)
    state = materialize(_corpus_and_state(spark, data_dir, k, seed)[1])
    w = token_weights(state, k, v, alpha, beta)
    u = hashed_uniform(seed, 0, F.col("doc_id"), F.col("pos"))
    return w.select("doc_id", "pos", F.col("topic").alias("old_topic"),
                    draw_from_weights(F.col("weights"), u, k).alias("new_topic"))


def initial_doc_topics(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                       alpha: float = DEFAULT_ALPHA, seed: int = DEFAULT_SEED) -> DataFrame:
    """theta of every clean document under the initial state."""
    return long_theta(doc_topic_arrays(spark, data_dir, k, alpha, seed))


def initial_topic_terms(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                        beta: float = DEFAULT_BETA, seed: int = DEFAULT_SEED) -> DataFrame:
    """phi of every topic over the whole vocabulary under the initial state."""
    vocab = read_table(spark, data_dir, "vocabulary")
    v = vocab.count()
    tokens = init_topic_assignments(spark, data_dir, k, seed)
    return topic_terms(tokens, vocab, k, v, beta)


def doc_topic_arrays(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                     alpha: float = DEFAULT_ALPHA, seed: int = DEFAULT_SEED) -> DataFrame:
    """Each clean document's initial theta as one array ordered by topic."""
    return doc_topics(_corpus_and_state(spark, data_dir, k, seed)[1], k, alpha)


def topic_assignment_arrays(spark: SparkSession, data_dir: str, k: int = DEFAULT_K,
                            seed: int = DEFAULT_SEED) -> DataFrame:
    """Each clean document's initial token topics in token order."""
    return _corpus_and_state(spark, data_dir, k, seed)[1].select("doc_id", "topics")


def read_phi(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model (topic, term_id, phi), copies collapsed."""
    return read_table(spark, data_dir, "topic_phi").select("topic", "term_id", "phi").distinct()


def topic_top_terms(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n most probable terms of each stored topic, with their words.

    A row_number filter per topic, which Spark plans as a partial top-n
    before the shuffle.
    """
    phi = read_phi(spark, data_dir)
    w = Window.partitionBy("topic").orderBy(F.desc("phi"), F.asc("term_id"))
    top = phi.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    vocab = read_table(spark, data_dir, "vocabulary").select("term_id", "term")
    return top.join(vocab, "term_id", "left").select("topic", "rank", "term_id", "term", "phi")


def topic_term_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored model as one phi array per topic, indexed by term id."""
    phi = read_phi(spark, data_dir)
    width = phi.agg(F.max("term_id")).first()[0]
    width = 0 if width is None else width + 1
    return matrix_rows(phi, "topic", "term_id", "phi", width=width, fill=0.0)


# -- equivalent SQL (DuckDB) -------------------------------------------------------

CLEAN_CORPUS_CTE = """clean AS (
  SELECT doc_id, lo AS term_ids, CAST(len(lo) AS INTEGER) AS n_tokens FROM (
    SELECT doc_id, count(*) AS n, count(*) FILTER (WHERE term_ids IS NULL) AS nulls,
           min(term_ids) AS lo, max(term_ids) AS hi
    FROM encoded_docs GROUP BY doc_id)
  WHERE NOT ((nulls > 0 AND nulls < n) OR lo <> hi) AND lo IS NOT NULL
    AND coalesce(list_min(lo), 0) >= 0
    AND coalesce(list_max(lo), -1) < (SELECT count(*) FROM vocabulary))"""

VALIDATE_ENCODED_CORPUS_SQL = f"WITH {CLEAN_CORPUS_CTE} SELECT * FROM clean"

CORPUS_TERM_COUNTS_SQL = f"""WITH {CLEAN_CORPUS_CTE},
toks AS (SELECT doc_id, unnest(term_ids) AS term_id FROM clean)
SELECT v.term_id, v.term, CAST(count(t.doc_id) AS BIGINT) AS n_tokens,
       CAST(count(DISTINCT t.doc_id) AS BIGINT) AS n_docs
FROM vocabulary v LEFT JOIN toks t ON v.term_id = t.term_id GROUP BY v.term_id, v.term"""

INIT_TOPIC_ASSIGNMENTS_SQL = f"""WITH {CLEAN_CORPUS_CTE},
toks AS (SELECT doc_id, CAST(unnest(range(len(term_ids))) AS INTEGER) AS pos,
                unnest(term_ids) AS term_id FROM clean)
SELECT doc_id, pos, term_id,
  CAST(floor(CAST(('0x' || substr(md5('42:-1:' || doc_id || ':' || pos), 1, 13)) AS BIGINT)
             / 4503599627370496.0 * 10) AS INTEGER) AS topic
FROM toks"""

TOPIC_TOP_TERMS_SQL = """
SELECT p.topic, CAST(p.rank AS INTEGER) AS rank, p.term_id, v.term, p.phi FROM (
  SELECT topic, term_id, phi, row_number() OVER (PARTITION BY topic ORDER BY phi DESC, term_id) AS rank
  FROM (SELECT DISTINCT topic, term_id, phi FROM topic_phi)) p
LEFT JOIN vocabulary v ON p.term_id = v.term_id WHERE p.rank <= 10"""

ASSIGNMENTS_CTE = f"""{CLEAN_CORPUS_CTE},
assigned AS (
  SELECT doc_id, pos, term_id,
    CAST(floor(CAST(('0x' || substr(md5('42:-1:' || doc_id || ':' || pos), 1, 13)) AS BIGINT)
               / 4503599627370496.0 * 10) AS INTEGER) AS topic
  FROM (SELECT doc_id, CAST(unnest(range(len(term_ids))) AS INTEGER) AS pos,
               unnest(term_ids) AS term_id FROM clean))"""

INITIAL_TOPIC_COUNTS_SQL = f"""WITH {ASSIGNMENTS_CTE}
SELECT 'term_topic' AS level, CAST(NULL AS BIGINT) AS doc_id, term_id, topic, count(*) AS n
FROM assigned GROUP BY term_id, topic
UNION ALL SELECT 'doc_topic', doc_id, NULL, topic, count(*) FROM assigned GROUP BY doc_id, topic
UNION ALL SELECT 'topic', NULL, NULL, topic, count(*) FROM assigned GROUP BY topic
UNION ALL SELECT 'doc', doc_id, NULL, NULL, count(*) FROM assigned GROUP BY doc_id"""

INITIAL_DOC_TOPICS_SQL = f"""WITH {ASSIGNMENTS_CTE},
cells AS (SELECT doc_id, topic, count(*) AS n FROM assigned GROUP BY doc_id, topic)
SELECT c.doc_id, CAST(t.topic AS INTEGER) AS topic,
       (coalesce(x.n, 0) + 2.0) / (c.n_tokens + 20.0) AS theta
FROM clean c CROSS JOIN range(10) t(topic)
LEFT JOIN cells x ON x.doc_id = c.doc_id AND x.topic = t.topic"""

DOC_TOPIC_ARRAYS_SQL = f"""WITH {ASSIGNMENTS_CTE},
cells AS (SELECT doc_id, topic, count(*) AS n FROM assigned GROUP BY doc_id, topic)
SELECT doc_id, list(theta ORDER BY topic) AS theta FROM (
  SELECT c.doc_id, t.topic, (coalesce(x.n, 0) + 2.0) / (c.n_tokens + 20.0) AS theta
  FROM clean c CROSS JOIN range(10) t(topic)
  LEFT JOIN cells x ON x.doc_id = c.doc_id AND x.topic = t.topic) GROUP BY doc_id"""

TOPIC_ASSIGNMENT_ARRAYS_SQL = f"""WITH {ASSIGNMENTS_CTE}
SELECT c.doc_id, coalesce(list(a.topic ORDER BY a.pos) FILTER (WHERE a.topic IS NOT NULL),
                          CAST([] AS INTEGER[])) AS topics
FROM clean c LEFT JOIN assigned a ON a.doc_id = c.doc_id GROUP BY c.doc_id"""

INITIAL_TOPIC_TERMS_SQL = f"""WITH {ASSIGNMENTS_CTE},
cells AS (SELECT term_id, topic, count(*) AS n FROM assigned GROUP BY term_id, topic),
totals AS (SELECT topic, count(*) AS n FROM assigned GROUP BY topic)
SELECT CAST(t.topic AS INTEGER) AS topic, v.term_id,
       (coalesce(x.n, 0) + 0.5) / (coalesce(nk.n, 0) + (SELECT count(*) FROM vocabulary) * 0.5) AS phi
FROM vocabulary v CROSS JOIN range(10) t(topic)
LEFT JOIN cells x ON x.term_id = v.term_id AND x.topic = t.topic
LEFT JOIN totals nk ON nk.topic = t.topic"""

INITIAL_TOKEN_TOPIC_WEIGHTS_SQL = f"""WITH {ASSIGNMENTS_CTE},
nwk AS (SELECT term_id, topic, count(*) AS n FROM assigned GROUP BY term_id, topic),
nk AS (SELECT topic, count(*) AS n FROM assigned GROUP BY topic),
ndk AS (SELECT doc_id, topic, count(*) AS n FROM assigned GROUP BY doc_id, topic),
nd AS (SELECT doc_id, count(*) AS n FROM assigned GROUP BY doc_id),
grid AS (SELECT a.doc_id, a.pos, a.term_id, k.k, CAST(a.topic = k.k AS INTEGER) AS own
         FROM assigned a CROSS JOIN range(10) k(k))
SELECT g.doc_id, g.pos, CAST(g.k AS INTEGER) AS topic,
       (coalesce(nwk.n, 0) - g.own + 0.5)
         / (coalesce(nk.n, 0) - g.own + (SELECT count(*) FROM vocabulary) * 0.5)
       * (coalesce(ndk.n, 0) - g.own + 2.0) / (nd.n - 1 + 20.0) AS weight
FROM grid g
LEFT JOIN nwk ON nwk.term_id = g.term_id AND nwk.topic = g.k
LEFT JOIN nk ON nk.topic = g.k
LEFT JOIN ndk ON ndk.doc_id = g.doc_id AND ndk.topic = g.k
JOIN nd ON nd.doc_id = g.doc_id"""

TOPIC_TERM_ARRAYS_SQL = """
WITH phi AS (SELECT DISTINCT topic, term_id, phi FROM topic_phi),
width AS (SELECT max(term_id) + 1 AS v FROM phi)
SELECT t.topic, list(coalesce(p.phi, 0.0) ORDER BY w.term_id) AS phi
FROM (SELECT DISTINCT topic FROM phi) t
CROSS JOIN (SELECT CAST(unnest(range((SELECT v FROM width))) AS INTEGER) AS term_id) w
LEFT JOIN phi p ON p.topic = t.topic AND p.term_id = w.term_id
GROUP BY t.topic"""

ENCODED_CORPUS_QUARANTINE_SQL = """
SELECT doc_id, CASE WHEN (nulls > 0 AND nulls < n) OR lo <> hi THEN 'conflict'
                    WHEN lo IS NULL THEN 'null' ELSE 'out_of_range' END AS reason
FROM (SELECT doc_id, count(*) AS n, count(*) FILTER (WHERE term_ids IS NULL) AS nulls,
             min(term_ids) AS lo, max(term_ids) AS hi FROM encoded_docs GROUP BY doc_id)
WHERE (nulls > 0 AND nulls < n) OR lo <> hi OR lo IS NULL
   OR coalesce(list_min(lo), 0) < 0
   OR coalesce(list_max(lo), -1) >= (SELECT count(*) FROM vocabulary)"""

"""Jobs that write their results as tables and return them as written.

Every table is committed as a whole: readers find the last complete version
with `latest_snapshot`, and a rerun after a failure adds no rows twice. Tables
go to `out_dir`, by default a fresh folder in the session's shared storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import letter_runs, normalize_term
from tessera.plans import gibbs, merges, purchases, ratings, text, topics
from tessera.plans.landing import (PARSERS, PURCHASE_COLUMNS, QUARANTINE_COLUMNS, RATING_COLUMNS, ParsedLines)
from tessera.session import scratch_path
from tessera.sources.landing import (ITEMS, PURCHASES, RATINGS, USERS, LandingSource, collapse_copies, read_lines, read_table,
                                     read_text_lines)
from tessera.sources.text_files import read_text_files
from tessera.streaming.snapshots import publish


def _publish_all(spark: SparkSession, out_dir: str | None, **tables: DataFrame) -> dict[str, DataFrame]:
    folder = out_dir or scratch_path(spark, "published")
    return {name: publish(table, f"{folder}/{name}") for name, table in tables.items()}


def write_lines(lines: DataFrame, source: LandingSource, columns: list[str], table_path: str) -> ParsedLines:
    """Parse lines and write the typed table and the quarantine in one pass, side by side in one table."""
    parsed = PARSERS[source.name](lines).select(*dict.fromkeys([*columns, *QUARANTINE_COLUMNS]), "is_valid")
    written = publish(parsed, table_path, "is_valid")
    return ParsedLines(written.where("is_valid").select(*columns), written.where("not is_valid").select(*QUARANTINE_COLUMNS))


def _load(spark: SparkSession, data_dir: str, source: LandingSource, columns: list[str], out_dir: str | None) -> DataFrame:
    folder = out_dir or scratch_path(spark, source.name)
    return write_lines(collapse_copies(read_lines(spark, data_dir, source)), source, columns, f"{folder}/{source.name}").table


def load_ratings(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed ratings and the quarantine of their lines; returns the ratings."""
    return _load(spark, data_dir, RATINGS, RATING_COLUMNS, out_dir)


def load_purchases(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the typed purchases and the quarantine of their lines; returns the purchases."""
    return _load(spark, data_dir, PURCHASES, PURCHASE_COLUMNS, out_dir)


def load_rating_file(spark: SparkSession, path: str, out_dir: str | None = None) -> ParsedLines:
    """Write the ratings of one large text file, numbered by line, and the quarantine of its invalid lines.

    Several tasks read the file. Equal lines at different places are rows of their own.
    """
    columns = ["line_no", "user_id", "item_id", "rating", "rated_at"]
    folder = out_dir or scratch_path(spark, "rating-file")
    return write_lines(read_text_lines(spark, path, line_sep=None), RATINGS, columns, f"{folder}/ratings")


def upsert_users(spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """Merge the user lines as one batch into the persistent current users table."""
    return merges.merge_user_lines(spark, read_lines(spark, data_dir, USERS), out_dir or scratch_path(spark, "users"), batch_id)


def user_history(spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """Merge the user lines as one batch into the persistent table of all profile versions."""
    return merges.merge_user_history(spark, read_lines(spark, data_dir, USERS), out_dir or scratch_path(spark, "user-history"), batch_id)


def upsert_items(spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """Merge the catalogue lines as one batch into the persistent current items table."""
    return merges.merge_item_lines(spark, read_lines(spark, data_dir, ITEMS), out_dir or scratch_path(spark, "items"), batch_id)


def latest_rating_per_user_item(spark: SparkSession, data_dir: str, out_dir: str | None = None, batch_id: int = 0) -> DataFrame:
    """Merge the rating lines as one batch into the persistent table of each user's latest rating of each item."""
    return merges.merge_rating_lines(spark, read_lines(spark, data_dir, RATINGS), out_dir or scratch_path(spark, "latest-ratings"), batch_id)


def purchase_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the one-row purchase report."""
    return _publish_all(spark, out_dir, purchase_report=purchases.purchase_report(spark, data_dir))["purchase_report"]


def purchase_report_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the purchase report as it stood at the end of every landing day."""
    history = purchases.report_by_day(load_purchases(spark, data_dir, out_dir))
    return _publish_all(spark, out_dir, purchase_report_history=history)["purchase_report_history"]


def rating_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the one-row rating report."""
    return _publish_all(spark, out_dir, rating_report=ratings.rating_report(spark, data_dir))["rating_report"]


def tokenize_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the tokens of all text files and the paths of unreadable ones in one pass; returns the tokens."""
    texts = read_text_files(spark, data_dir)
    rows = texts.select("path", F.col("text").isNull().alias("unreadable"), F.posexplode_outer(letter_runs("text")).alias("pos", "run")).where(
        "unreadable or pos is not null").select("path", F.col("pos").cast("int").alias("pos"), normalize_term(F.col("run")).alias("term"), "unreadable")
    written = publish(rows, f"{out_dir or scratch_path(spark, 'tokens')}/tokens", "unreadable")
    return written.where("not unreadable").drop("unreadable")


def stem_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write all text files with their words stemmed, and the paths of unreadable ones."""
    return _publish_all(spark, out_dir, stemmed=text.stem_corpus(spark, data_dir), quarantine=text.text_quarantine(spark, data_dir))["stemmed"]


def encode_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the term vocabulary and the corpus encoded by it; returns the corpus."""
    encoded = text.encode_tokens(text.tokenize_corpus(spark, data_dir))
    return _publish_all(spark, out_dir, vocabulary=encoded.vocabulary, corpus=encoded.corpus)["corpus"]


def encode_stemmed_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the stem vocabulary and the corpus encoded by it; returns the corpus."""
    encoded = text.encode_stems(read_text_files(spark, data_dir))
    return _publish_all(spark, out_dir, vocabulary=encoded.vocabulary, corpus=encoded.corpus)["corpus"]


def validate_encoded_corpus(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean training documents and the quarantine of the others; returns the clean ones."""
    corpus = topics.validate_corpus(read_table(spark, data_dir, "encoded_docs"), topics.vocabulary_size(spark, data_dir))
    return _publish_all(spark, out_dir, clean=corpus.clean, quarantine=corpus.quarantine)["clean"]


def infer_document_topics(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the topic mixtures of the unseen documents and the quarantine of rejected ones; returns the mixtures."""
    return _publish_all(spark, out_dir, mixtures=gibbs.infer_document_topics(spark, data_dir),
                        quarantine=gibbs.unseen_corpus(spark, data_dir).quarantine)["mixtures"]

"""Landing jobs: parse raw lines into typed tables, quarantine the rest.

Rules shared by every source: copies of a line (file_name, line_no) collapse
to the earliest arrival; one trailing carriage return is removed; fields are
split on the source's separator with every empty part kept; ids are kept
exactly as written.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.fields import (field, parse_digits_int, parse_epoch_seconds, parse_int,
                                      parse_money, release_year, split_fields, strip_one_cr,
                                      utc_day)
from tessera.operators.merge import latest_per_key
from tessera.operators.profile import combine_rows
from tessera.sources.landing import (ITEMS, PURCHASES, RATINGS, SOURCES, USERS,
                                     LandingSource, collapse_copies, read_lines)

RATING_COLUMNS = ["file_name", "line_no", "user_id", "item_id", "rating", "rated_at",
                  "arrived_at"]
PURCHASE_COLUMNS = ["file_name", "line_no", "user", "product", "price", "arrived_at"]
USER_COLUMNS = ["user_id", "age", "gender", "occupation", "zip_code", "arrived_at"]
ITEM_COLUMNS = ["item_id", "title", "release_date", "release_year", "arrived_at"]
QUARANTINE_COLUMNS = ["file_name", "line_no", "value"]


@dataclass
class ParsedLines:
    """A typed table and the quarantine of lines that failed to parse."""
    table: DataFrame
    quarantine: DataFrame

    def write(self, table_path: str, quarantine_path: str, mode: str = "errorifexists") -> None:
        """Write both tables.

        Output is committed as a whole, and nothing is ever appended, so a
        rerun cannot add duplicate rows: by default it refuses an existing
        folder, and with mode="overwrite" (the caller's explicit choice) it
        replaces it.
        """
        self.table.write.mode(mode).parquet(table_path)
        self.quarantine.write.mode(mode).parquet(quarantine_path)


def _valid(cond: Column) -> Column:
    return F.coalesce(cond, F.lit(False))


def _typed(lines: DataFrame, source: LandingSource, fields: dict[str, Column]) -> DataFrame:
    """Split each line once and add its typed fields.

    The fields come out of a one-row generator, which a filter on them
    cannot be pushed beneath; pushed into a plain projection, a filter on
    validity would inline the split once per field it reads.
    """
    split = lines.withColumn("_f", split_fields(strip_one_cr("value"), source.sep))
    typed = F.struct(F.size("_f").alias("_n"), *[c.alias(n) for n, c in fields.items()])
    return split.select(*lines.columns, F.inline(F.array(typed)))


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Type collapsed rating lines and flag the valid ones.

    Valid: four tab-separated fields, non-empty user_id and item_id, a rating
    of optional spaces, optional minus, digits and optional spaces that fits
    32 bits, and rated_at as digits of epoch seconds.
    """
    typed = _typed(lines, RATINGS, {
        "user_id": field("_f", 0), "item_id": field("_f", 1),
        "rating": parse_int(field("_f", 2)), "rated_at": parse_epoch_seconds(field("_f", 3))})
    valid = ((F.col("_n") == 4) & (F.col("user_id") != "") & (F.col("item_id") != "")
             & F.col("rating").isNotNull() & F.col("rated_at").isNotNull())
    return typed.withColumn("is_valid", _valid(valid)).drop("_n")


def parse_purchase_lines(lines: DataFrame) -> DataFrame:
    """Type collapsed purchase lines and flag the valid ones.

    Valid: exactly three comma-separated fields (quotes are ordinary
    characters), non-empty user and product, and a price that is, once
    trimmed, an optional minus, digits and up to two decimals.
    """
    typed = _typed(lines, PURCHASES, {
        "user": field("_f", 0), "product": field("_f", 1), "price": parse_money(field("_f", 2))})
    valid = ((F.col("_n") == 3) & (F.col("user") != "") & (F.col("product") != "")
             & F.col("price").isNotNull())
    return typed.withColumn("is_valid", _valid(valid)).drop("_n")


def parse_user_lines(lines: DataFrame) -> DataFrame:
    """Type collapsed user lines: five '|' fields and a non-empty user_id.

    age is an integer only when the field is digits; other fields stay raw.
    """
    typed = _typed(lines, USERS, {
        "user_id": field("_f", 0), "age": parse_digits_int(field("_f", 1)),
        "gender": field("_f", 2), "occupation": field("_f", 3), "zip_code": field("_f", 4)})
    valid = (F.col("_n") == 5) & (F.col("user_id") != "")
    return typed.withColumn("is_valid", _valid(valid)).drop("_n")


def parse_item_lines(lines: DataFrame) -> DataFrame:
    """Type collapsed catalogue lines: at least three '|' fields and a
    non-empty item_id; release_year follows `release_year`."""
    typed = _typed(lines, ITEMS, {
        "item_id": field("_f", 0), "title": field("_f", 1), "release_date": field("_f", 2),
        "release_year": release_year(field("_f", 2))})
    valid = (F.col("_n") >= 3) & (F.col("item_id") != "")
    return typed.withColumn("is_valid", _valid(valid)).drop("_n")


PARSERS = {
    RATINGS.name: parse_rating_lines,
    PURCHASES.name: parse_purchase_lines,
    USERS.name: parse_user_lines,
    ITEMS.name: parse_item_lines,
}


def _split(parsed: DataFrame, columns: list[str]) -> ParsedLines:
    return ParsedLines(parsed.filter("is_valid").select(*columns),
                       parsed.filter(~F.col("is_valid")).select(*QUARANTINE_COLUMNS))


def parse_ratings(lines: DataFrame) -> ParsedLines:
    """Ratings table and quarantine from raw rating lines (copies allowed)."""
    return _split(parse_rating_lines(collapse_copies(lines)), RATING_COLUMNS)


def parse_purchases(lines: DataFrame) -> ParsedLines:
    """Purchases table and quarantine from raw purchase lines."""
    return _split(parse_purchase_lines(collapse_copies(lines)), PURCHASE_COLUMNS)


def current_users(lines: DataFrame) -> ParsedLines:
    """Current users: per user_id the valid line that arrived last.

    Ties on arrival go to the larger file_name, then the larger line_no.
    """
    parsed = parse_user_lines(collapse_copies(lines))
    valid = parsed.filter("is_valid")
    table = latest_per_key(valid, ["user_id"], ["arrived_at", "file_name", "line_no"],
                           ["age", "gender", "occupation", "zip_code"])
    return ParsedLines(table.select(*USER_COLUMNS),
                       parsed.filter(~F.col("is_valid")).select(*QUARANTINE_COLUMNS))


def current_items(lines: DataFrame) -> ParsedLines:
    """Current catalogue: per item_id the valid line that arrived last."""
    parsed = parse_item_lines(collapse_copies(lines))
    valid = parsed.filter("is_valid")
    table = latest_per_key(valid, ["item_id"], ["arrived_at", "file_name", "line_no"],
                           ["title", "release_date", "release_year"])
    return ParsedLines(table.select(*ITEM_COLUMNS),
                       parsed.filter(~F.col("is_valid")).select(*QUARANTINE_COLUMNS))


# -- jobs over a data folder -------------------------------------------------

def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated ratings: one row per valid rating line."""
    return parse_ratings(read_lines(spark, data_dir, RATINGS)).table


def rating_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating lines that failed to parse: file_name, line_no, value."""
    return parse_ratings(read_lines(spark, data_dir, RATINGS)).quarantine


def purchase_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase lines that failed to parse: file_name, line_no, value."""
    return parse_purchases(read_lines(spark, data_dir, PURCHASES)).quarantine


def user_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """User lines that failed to parse."""
    return current_users(read_lines(spark, data_dir, USERS)).quarantine


def item_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue lines that failed to parse."""
    return current_items(read_lines(spark, data_dir, ITEMS)).quarantine


def load_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, de-duplicated purchases with exact decimal prices."""
    return parse_purchases(read_lines(spark, data_dir, PURCHASES)).table


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current users table: one row per user_id, latest valid line."""
    return current_users(read_lines(spark, data_dir, USERS)).table


def upsert_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current items table: one row per item_id, latest valid line."""
    return current_items(read_lines(spark, data_dir, ITEMS)).table


def source_quality(raw: DataFrame, source: LandingSource) -> DataFrame:
    """One-row quality profile of one landing source's raw lines."""
    lines = collapse_copies(raw, with_copies=True)
    parsed = PARSERS[source.name](lines)
    per_line = parsed.agg(
        F.sum("n_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(strip_one_cr("value") == "").alias("n_blank"),
        F.count_if(~F.col("is_valid")).alias("n_invalid"))
    per_file = (raw.select("file_name", utc_day("arrived_at").alias("day"))
                .groupBy("file_name").agg(F.count_distinct("day").alias("n_days"))
                .agg(F.count(F.lit(1)).alias("n_files"),
                     F.count_if(F.col("n_days") > 1).alias("n_redelivered_files")))
    row = combine_rows(per_line, per_file)
    return row.select(
        F.lit(source.name).alias("source"),
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.col("n_lines").cast("bigint").alias("n_lines"),
        (F.coalesce("n_rows", F.lit(0)) - F.col("n_lines")).cast("bigint").alias("n_repeats"),
        F.col("n_files").cast("bigint").alias("n_files"),
        F.col("n_redelivered_files").cast("bigint").alias("n_redelivered_files"),
        F.col("n_blank").cast("bigint").alias("n_blank"),
        F.col("n_invalid").cast("bigint").alias("n_invalid"))


def landing_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landing source: rows, distinct lines, repeats, files, files that
    landed on more than one UTC day, blank lines and invalid lines."""
    reports = [source_quality(read_lines(spark, data_dir, s), s) for s in SOURCES]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def line_arity(lines: DataFrame, source: LandingSource) -> DataFrame:
    """Distinct lines of one source counted by number of fields."""
    return (collapse_copies(lines)
            .select(F.size(split_fields(strip_one_cr("value"), source.sep)).alias("n_fields"))
            .groupBy("n_fields").agg(F.count(F.lit(1)).alias("n_lines"))
            .select(F.lit(source.name).alias("source"),
                    F.col("n_fields").cast("int").alias("n_fields"), "n_lines"))


def line_arity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct landing lines of each source by their number of fields."""
    parts = [line_arity(read_lines(spark, data_dir, s), s) for s in SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def first_record(lines: DataFrame, sep: str) -> DataFrame:
    """The first line in file order, split into raw fields.

    Smallest file_name (code-point order), then smallest line_no, then the
    earliest copy. A single global minimum: partial minima are combined, so
    no sort and no task sees more than its own input.
    """
    first = lines.agg(F.min(F.struct("file_name", "line_no", "arrived_at", "value")).alias("r"))
    return (first.filter(F.col("r").isNotNull())
            .select(F.col("r.file_name").alias("file_name"), F.col("r.line_no").alias("line_no"),
                    split_fields(F.col("r.value"), sep).alias("fields")))


def first_rating_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first rating record in file order, unvalidated, as raw fields."""
    return first_record(read_lines(spark, data_dir, RATINGS), RATINGS.sep)


# -- equivalent SQL ------------------------------------------------------------
# DuckDB statements over the landing tables registered as views under their
# own names. They restate each job declaratively and are compared with the
# Spark plans in the tests.

def _first_copy_sql(table: str) -> str:
    return (f"SELECT file_name, line_no, min(arrived_at) AS arrived_at, "
            f"arg_min(value, arrived_at) AS value FROM {table} GROUP BY file_name, line_no")


def _fields_sql(table: str, sep_sql: str) -> str:
    return (f"SELECT *, string_split(regexp_replace(value, '\\r$', ''), {sep_sql}) AS f "
            f"FROM ({_first_copy_sql(table)})")


RATING_VALID_SQL = ("len(f) = 4 AND f[1] <> '' AND f[2] <> '' "
                    "AND regexp_full_match(f[3], ' *-?[0-9]+ *') "
                    "AND TRY_CAST(trim(f[3]) AS INTEGER) IS NOT NULL "
                    "AND regexp_full_match(f[4], '[0-9]+') AND TRY_CAST(f[4] AS BIGINT) IS NOT NULL")
PURCHASE_VALID_SQL = ("len(f) = 3 AND f[1] <> '' AND f[2] <> '' "
                      "AND regexp_full_match(trim(f[3]), '-?[0-9]+(\\.[0-9]{1,2})?') "
                      "AND TRY_CAST(trim(f[3]) AS DECIMAL(18,2)) IS NOT NULL")
USER_VALID_SQL = "len(f) = 5 AND f[1] <> ''"
ITEM_VALID_SQL = "len(f) >= 3 AND f[1] <> ''"

RATING_FIELDS_SQL = _fields_sql("rating_lines", "chr(9)")
PURCHASE_FIELDS_SQL = _fields_sql("purchase_lines", "','")
USER_FIELDS_SQL = _fields_sql("user_lines", "'|'")
ITEM_FIELDS_SQL = _fields_sql("item_lines", "'|'")

# Common table expressions defining ratings, purchases, users and items.
RATINGS_CTE = f"""ratings AS (
  SELECT file_name, line_no, f[1] AS user_id, f[2] AS item_id,
         TRY_CAST(trim(f[3]) AS INTEGER) AS rating,
         to_timestamp(TRY_CAST(f[4] AS BIGINT)) AS rated_at, arrived_at
  FROM ({RATING_FIELDS_SQL}) WHERE {RATING_VALID_SQL})"""
PURCHASES_CTE = f"""purchases AS (
  SELECT file_name, line_no, f[1] AS "user", f[2] AS product,
         TRY_CAST(trim(f[3]) AS DECIMAL(18,2)) AS price, arrived_at
  FROM ({PURCHASE_FIELDS_SQL}) WHERE {PURCHASE_VALID_SQL})"""
USERS_CTE = f"""users AS (
  SELECT user_id, age, gender, occupation, zip_code, arrived_at FROM (
    SELECT f[1] AS user_id,
           CASE WHEN regexp_full_match(f[2], '[0-9]+') THEN TRY_CAST(f[2] AS INTEGER) END AS age,
           f[3] AS gender, f[4] AS occupation, f[5] AS zip_code, arrived_at,
           row_number() OVER (PARTITION BY f[1]
                              ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS rn
    FROM ({USER_FIELDS_SQL}) WHERE {USER_VALID_SQL}) WHERE rn = 1)"""
ITEMS_CTE = f"""items AS (
  SELECT item_id, title, release_date,
         CASE WHEN len(string_split(regexp_replace(release_date, '-+$', ''), '-')) = 3
              THEN string_split(regexp_replace(release_date, '-+$', ''), '-')[3] END AS release_year,
         arrived_at FROM (
    SELECT f[1] AS item_id, f[2] AS title, f[3] AS release_date, arrived_at,
           row_number() OVER (PARTITION BY f[1]
                              ORDER BY arrived_at DESC, file_name DESC, line_no DESC) AS rn
    FROM ({ITEM_FIELDS_SQL}) WHERE {ITEM_VALID_SQL}) WHERE rn = 1)"""

LOAD_RATINGS_SQL = f"WITH {RATINGS_CTE} SELECT * FROM ratings"
RATING_QUARANTINE_SQL = (f"SELECT file_name, line_no, value FROM ({RATING_FIELDS_SQL}) "
                         f"WHERE NOT coalesce({RATING_VALID_SQL}, false)")
LOAD_PURCHASES_SQL = f"WITH {PURCHASES_CTE} SELECT * FROM purchases"
PURCHASE_QUARANTINE_SQL = (f"SELECT file_name, line_no, value FROM ({PURCHASE_FIELDS_SQL}) "
                           f"WHERE NOT coalesce({PURCHASE_VALID_SQL}, false)")
USER_QUARANTINE_SQL = (f"SELECT file_name, line_no, value FROM ({USER_FIELDS_SQL}) "
                       f"WHERE NOT coalesce({USER_VALID_SQL}, false)")
ITEM_QUARANTINE_SQL = (f"SELECT file_name, line_no, value FROM ({ITEM_FIELDS_SQL}) "
                       f"WHERE NOT coalesce({ITEM_VALID_SQL}, false)")
UPSERT_USERS_SQL = f"WITH {USERS_CTE} SELECT * FROM users"
UPSERT_ITEMS_SQL = f"WITH {ITEMS_CTE} SELECT * FROM items"

FIRST_RATING_RECORD_SQL = """
SELECT file_name, line_no, string_split(value, chr(9)) AS fields
FROM rating_lines ORDER BY file_name, line_no, arrived_at LIMIT 1"""


def _quality_sql(source: str, table: str, fields_sql: str, valid_sql: str) -> str:
    return f"""SELECT '{source}' AS source,
  (SELECT count(*) FROM {table}) AS n_rows,
  count(*) AS n_lines,
  (SELECT count(*) FROM {table}) - count(*) AS n_repeats,
  (SELECT count(DISTINCT file_name) FROM {table}) AS n_files,
  (SELECT count(*) FROM (SELECT file_name FROM {table}
     GROUP BY file_name HAVING count(DISTINCT CAST(arrived_at AT TIME ZONE 'UTC' AS DATE)) > 1))
     AS n_redelivered_files,
  count(*) FILTER (WHERE regexp_replace(value, '\\r$', '') = '') AS n_blank,
  count(*) FILTER (WHERE NOT coalesce({valid_sql}, false)) AS n_invalid
FROM ({fields_sql})"""


LANDING_QUALITY_REPORT_SQL = " UNION ALL ".join([
    _quality_sql("ratings", "rating_lines", RATING_FIELDS_SQL, RATING_VALID_SQL),
    _quality_sql("purchases", "purchase_lines", PURCHASE_FIELDS_SQL, PURCHASE_VALID_SQL),
    _quality_sql("users", "user_lines", USER_FIELDS_SQL, USER_VALID_SQL),
    _quality_sql("items", "item_lines", ITEM_FIELDS_SQL, ITEM_VALID_SQL),
])

LINE_ARITY_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS source, CAST(len(f) AS INTEGER) AS n_fields, count(*) AS n_lines "
    f"FROM ({fields}) GROUP BY len(f)"
    for name, fields in [("ratings", RATING_FIELDS_SQL), ("purchases", PURCHASE_FIELDS_SQL),
                         ("users", USER_FIELDS_SQL), ("items", ITEM_FIELDS_SQL)])

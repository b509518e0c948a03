"""Landing lines: one row per line of a delimited file as it landed.

Each landing table has (file_name, line_no, arrived_at, value). A line is
identified by (file_name, line_no); a file that lands again produces copies
of its lines that differ only in arrived_at. `collapse_copies` keeps the
earliest copy of every line.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.fields import COMMA, PIPE, TAB

LINE_KEY = ["file_name", "line_no"]


@dataclass(frozen=True)
class LandingSource:
    """A landing table and the separator of its lines."""
    name: str
    table: str
    sep: str


# The four landing sources, named after the tables they profile.
RATINGS = LandingSource("ratings", "rating_lines", TAB)
PURCHASES = LandingSource("purchases", "purchase_lines", COMMA)
USERS = LandingSource("users", "user_lines", PIPE)
ITEMS = LandingSource("items", "item_lines", PIPE)
SOURCES = (RATINGS, PURCHASES, USERS, ITEMS)


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one Parquet table `<data_dir>/<table>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table}.parquet")


def read_lines(spark: SparkSession, data_dir: str, source: LandingSource) -> DataFrame:
    """Read the raw landing lines of one source."""
    return read_table(spark, data_dir, source.table).select(
        "file_name", "line_no", "arrived_at", "value")


def read_text_lines(spark: SparkSession, paths: str | list[str], line_sep: str | None = "\n") -> DataFrame:
    """Read delimited text files as landing lines.

    One row per physical line, blank lines included, with the file's path as
    file_name, the 1-based line number and the file's modification time as
    arrived_at. With `line_sep` None, a line ends at a line feed, a carriage
    return, or both together.

    A large file is read in splits by several tasks. A first pass counts the
    lines of every split; the lines before a split give its first number. These
    few numbers go to every task, so the lines themselves are never shuffled.
    """
    reader = spark.read if line_sep is None else spark.read.option("lineSep", line_sep)
    # Rows are numbered through within each task, so a split's rows have consecutive numbers.
    lines = reader.text(paths).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_modification_time").alias("arrived_at"),
        F.col("_metadata.file_block_start").alias("split_start"), F.monotonically_increasing_id().alias("row"), "value")
    splits = lines.groupBy("file_name", "split_start").agg(F.min("row").alias("first_row"), F.count("*").alias("n_lines"))
    earlier = Window.partitionBy("file_name").orderBy("split_start").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_name", "split_start", "first_row", F.coalesce(F.sum("n_lines").over(earlier), F.lit(0)).alias("lines_before"))
    return lines.join(F.broadcast(starts), ["file_name", "split_start"]).select(
        "file_name", (F.col("row") - F.col("first_row") + F.col("lines_before") + 1).alias("line_no"), "arrived_at", "value")


def collapse_copies(lines: DataFrame, with_copies: bool = False) -> DataFrame:
    """One row per (file_name, line_no): the copy that arrived first.

    An aggregation rather than a window, so copies are combined map-side
    before the shuffle and a line delivered many times never lands whole
    in one task. Copies arriving at the same instant are identical.
    """
    aggs = [F.min(F.struct("arrived_at", "value")).alias("_first")]
    if with_copies:
        aggs.append(F.count(F.lit(1)).alias("n_copies"))
    out = lines.groupBy(*LINE_KEY).agg(*aggs)
    cols = [*LINE_KEY, F.col("_first.arrived_at").alias("arrived_at"),
            F.col("_first.value").alias("value")]
    if with_copies:
        cols.append("n_copies")
    return out.select(*cols)


def scan_delimited(spark: SparkSession, paths: str | list[str], sep: str,
                   positions: dict[str, int]) -> DataFrame:
    """Read delimited text files into named string columns by position.

    No header, quoting or trimming: quotes are ordinary characters, empty
    fields are empty strings, and blank lines are rows. Fields past the end
    of a short line are NULL. file_name and line_no identify each line.
    """
    from tessera.functions.fields import project_fields, split_fields
    lines = read_text_lines(spark, paths)
    parts = split_fields(F.col("value"), sep)
    return lines.select("file_name", "line_no", *project_fields(parts, positions))

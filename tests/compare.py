"""Compare a Spark result with DuckDB's answer to the same question."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["rating_lines", "purchase_lines", "user_lines", "item_lines", "text_files",
          "encoded_docs", "unseen_docs", "vocabulary", "topic_phi"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the data folder's tables as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, decimal.Decimal):
        return ("n", float(v))
    if isinstance(v, float):
        return ("n", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("n", float(v))
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if v is None:
        return ("0", None)
    return ("s", v)


def _sort_key(row):
    out = []
    for kind, v in row:
        if kind == "n":
            out.append((kind, round(v, 6) if not math.isnan(v) else 0.0))
        else:
            out.append((kind, repr(v)))
    return out


def _close(a, b) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "n":
        return math.isclose(a[1], b[1], rel_tol=1e-9, abs_tol=1e-9)
    if a[0] == "l":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a[1] == b[1]


def assert_same_rows(spark_rows, duck_rows, columns=None):
    """Rows equal as multisets, numbers within a relative 1e-9."""
    left = sorted(([_norm(v) for v in r] for r in spark_rows), key=_sort_key)
    right = sorted(([_norm(v) for v in r] for r in duck_rows), key=_sort_key)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for i, (a, b) in enumerate(zip(left, right)):
        assert len(a) == len(b), f"column counts differ at row {i}"
        for j, (x, y) in enumerate(zip(a, b)):
            name = columns[j] if columns else j
            assert _close(x, y), f"row {i} column {name}: spark {x} vs sql {y}"


def check_against_sql(df, sql: str, data_dir: str):
    """Collect a Spark DataFrame and compare it with the SQL's answer."""
    rows = [tuple(r) for r in df.collect()]
    con = duck(data_dir)
    expected = con.execute(sql).fetchall()
    assert_same_rows(rows, expected, df.columns)

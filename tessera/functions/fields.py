"""Field-level parsing of delimited landing lines.

Lines are split by position with no header handling, quoting or trimming:
quotes are ordinary characters and an empty field is a value, not a NULL.
Every helper returns a Column, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TAB = "\t"
COMMA = ","
PIPE = "|"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_one_cr(value: Column | str) -> Column:
    """Remove one trailing carriage return, as left by CRLF files."""
    return F.regexp_replace(_col(value), r"\r\z", "")


def split_fields(value: Column | str, sep: str) -> Column:
    """Split on a literal separator, keeping every empty part.

    'a|b|' gives three parts and an empty line gives one.
    """
    return F.split(_col(value), r"\Q" + sep + r"\E", -1)


def field_count(value: Column | str, sep: str) -> Column:
    """Number of separators plus one."""
    return F.size(split_fields(value, sep))


def field(parts: Column | str, index: int) -> Column:
    """Zero-based field of a split line, NULL when the line is too short."""
    return F.get(_col(parts), index)


def project_fields(parts: Column | str, positions: dict[str, int]) -> list[Column]:
    """Named columns picked from a split line by zero-based position."""
    return [field(parts, i).alias(name) for name, i in positions.items()]


def has_arity(text: Column | str, sep: str, n: int) -> Column:
    """True when the text splits into exactly n parts after trailing
    separators are dropped (as a split that discards trailing empty parts
    would count them); a text of separators only has no parts."""
    stripped = F.regexp_replace(_col(text), r"(\Q" + sep + r"\E)+\z", "")
    parts = F.when(stripped == "", F.lit(0)).otherwise(F.size(split_fields(stripped, sep)))
    return F.coalesce(parts == n, F.lit(False))


def parse_int(text: Column | str) -> Column:
    """Optional spaces, optional minus, digits, optional spaces; 32-bit.

    NULL when the text does not have that shape or overflows.
    """
    t = _col(text)
    return F.when(t.rlike(r"^ *-?[0-9]+ *\z"), F.trim(t).try_cast("int"))


def parse_digits_int(text: Column | str) -> Column:
    """Base-10 digits only, as a 32-bit integer; otherwise NULL."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("int"))


def parse_epoch_seconds(text: Column | str) -> Column:
    """Base-10 digits of epoch seconds as a UTC timestamp; otherwise NULL.

    Values beyond the timestamp range give NULL instead of an overflow.
    """
    t = _col(text)
    secs = F.when(t.rlike(r"^[0-9]+\z"), t.try_cast("bigint"))
    # Largest number of seconds whose microseconds still fit in 64 bits.
    return F.when(secs <= F.lit(9223372036854), F.timestamp_seconds(secs))


def parse_money(text: Column | str, precision: int = 18, scale: int = 2) -> Column:
    """Price text as an exact decimal: trimmed, optional minus, digits and
    an optional point with one or two digits. Otherwise NULL."""
    t = F.trim(_col(text))
    return F.when(t.rlike(r"^-?[0-9]+(\.[0-9]{1,2})?\z"),
                  t.try_cast(f"decimal({precision},{scale})"))


def release_year(release_date: Column | str) -> Column:
    """The year of a 'dd-Mon-yyyy' release date, taken as the third '-' part.

    Trailing '-' are stripped first; the rest must split into exactly three
    parts, empty ones counting. Dates are not validated, so '1995-01-02'
    gives '02' and '--1995' gives '1995'; anything else gives NULL.
    """
    stripped = F.regexp_replace(_col(release_date), r"-+\z", "")
    parts = F.split(stripped, "-", -1)
    return F.when(F.size(parts) == 3, F.get(parts, 2))


def utc_day(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / 86400).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))

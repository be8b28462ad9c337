"""Date expressions: export date parsing, yyyymmdd keys, UTC dates of instants."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text layouts accepted for export dates, tried in this order (month names are English,
# case is ignored by Spark's parser), each with the shape a cell must have to be tried.
EXPORT_DATE_FORMATS = (
    ("yyyy-MM-dd", r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
    ("M/d/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("MMM d yyyy", r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{4}$"),
    ("MMM d, yyyy", r"^[A-Za-z]{3} [0-9]{1,2}, [0-9]{4}$"),
    ("MMMM d, yyyy", r"^[A-Za-z]+ [0-9]{1,2}, [0-9]{4}$"),
)
# Spreadsheet serial day numbers: day 0 is 1899-12-30; only five-digit values in this range count.
SERIAL_EPOCH = dt.date(1899, 12, 30)
SERIAL_MIN, SERIAL_MAX = 40000, 50000

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_export_date(c: str | Column, serial_min: int = SERIAL_MIN, serial_max: int = SERIAL_MAX) -> Column:
    """Parse one messy date cell; anything unreadable or impossible gives NULL.

    A layout is only tried on cells of its shape: a failed parse costs an exception inside
    the parser, so the cheap shape test keeps the parse to cells that can match.
    """
    t = F.trim(_col(c))
    parsed = [F.when(t.rlike(shape), F.try_to_date(t, fmt)) for fmt, shape in EXPORT_DATE_FORMATS]
    n = t.try_cast("int")
    serial = F.when(
        t.rlike("^[0-9]{5}$") & n.between(serial_min, serial_max),
        F.date_add(F.lit(SERIAL_EPOCH), n),
    )
    return F.coalesce(*parsed, serial)


def date_key(c: str | Column) -> Column:
    """Date -> int yyyymmdd (NULL stays NULL)."""
    d = _col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_date(c: str | Column) -> Column:
    """Int yyyymmdd -> date."""
    return F.try_to_date(_col(c).cast("string"), "yyyyMMdd")


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def year_month(d: str | Column) -> Column:
    """'yyyy-MM' of a date."""
    return F.date_format(_col(d), "yyyy-MM")


def whole_days_between(start_ts: str | Column, end_ts: str | Column) -> Column:
    """Whole 24-hour periods from one instant to a later one (floor, may be negative)."""
    micros = F.unix_micros(_col(end_ts)) - F.unix_micros(_col(start_ts))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int")


def as_date(value) -> dt.date:
    """Accept a date, datetime or ISO text for an as-of parameter."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def as_instant(value) -> dt.datetime:
    """Accept a datetime, date or ISO text as a UTC instant."""
    if isinstance(value, dt.datetime):
        return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date):
        return dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    parsed = dt.datetime.fromisoformat(str(value).replace("Z", "+00:00"))
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=dt.timezone.utc)


def instant_literal(value) -> Column:
    """A timestamp literal for a UTC instant, independent of the session time zone."""
    inst = as_instant(value)
    micros = int((inst - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))
    return F.timestamp_micros(F.lit(micros))

"""Calendar months an ingest run covers.

A run is described by ``now``, ``recent`` (how many months back from now to
start; negative starts at the history start) and ``skip_current`` (leave out
the month that is still running). The result is a short list of half-open
UTC ranges, at most one per month of history, so it is built on the driver
and joined or used as a filter; the facts never leave the executors.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from livetally.constants import HISTORY_START

Month = tuple[str, datetime, datetime]

MONTHS_SCHEMA = T.StructType(
    [
        T.StructField("period", T.StringType(), False),
        T.StructField("lo", T.TimestampType(), False),
        T.StructField("hi", T.TimestampType(), False),
    ]
)


def _utc(t: datetime) -> datetime:
    return t.replace(tzinfo=timezone.utc) if t.tzinfo is None else t.astimezone(timezone.utc)


def minus_months(t: datetime, months: int) -> datetime:
    """The same day and time ``months`` calendar months earlier, the day
    clipped to the length of the target month."""
    index = t.year * 12 + (t.month - 1) - months
    year, month = divmod(index, 12)
    day = min(t.day, monthrange(year, month + 1)[1])
    return t.replace(year=year, month=month + 1, day=day)


def month_start(t: datetime) -> datetime:
    """The first instant of the month of an instant."""
    return t.replace(day=1, hour=0, minute=0, second=0, microsecond=0)


def next_month(t: datetime) -> datetime:
    """The first instant of the month after that of an instant."""
    start = month_start(t)
    return start.replace(year=start.year + 1, month=1) if start.month == 12 else start.replace(month=start.month + 1)


def select_months(
    now: datetime, recent: int, skip_current: bool, history_start: datetime = HISTORY_START
) -> list[Month]:
    """The months of one run as (period 'YYYY-MM', lo, hi), lo inclusive and
    hi exclusive, in UTC. The first month starts at the first instant of the
    month ``recent`` months before now, or at the history start when
    ``recent`` is negative; months are taken while their start is before now,
    or before now minus one month with ``skip_current``."""
    now = _utc(now)
    lo = month_start(minus_months(now, recent)) if recent >= 0 else _utc(history_start)
    limit = minus_months(now, 1) if skip_current else now
    months = []
    while lo < limit:
        hi = next_month(lo)
        months.append((f"{lo.year:04d}-{lo.month:02d}", lo, hi))
        lo = hi
    return months


def month_span(first: str, last: str) -> list[Month]:
    """Every month from one 'YYYY-MM' month to another, both included."""
    lo, end = (datetime.strptime(month, "%Y-%m").replace(tzinfo=timezone.utc) for month in (first, last))
    months = []
    while lo <= end:
        months.append((f"{lo:%Y-%m}", lo, next_month(lo)))
        lo = next_month(lo)
    return months


def months_frame(spark: SparkSession, months: list[Month]) -> DataFrame:
    """The months of a run as a small DataFrame (period, lo, hi)."""
    return spark.createDataFrame(months, MONTHS_SCHEMA)


def within(ts: str, months: list[Month]):
    """Rows whose instant lies in one of the months. The months of a run are
    contiguous, so this is one range test, which reaches the Parquet scan as
    a pushed filter."""
    if not months:
        return F.lit(False)
    lo, hi = min(m[1] for m in months), max(m[2] for m in months)
    return (F.col(ts) >= F.lit(lo)) & (F.col(ts) < F.lit(hi))

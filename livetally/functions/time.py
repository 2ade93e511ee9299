"""Time expressions. Periods are UTC calendar months written 'YYYY-MM'.

They are derived from the instant itself (seconds since 1970), so the result
does not depend on the session time zone.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, null for null."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(SECONDS_PER_DAY * 1_000_000))
    return F.date_from_unix_date(days.cast("int"))


def utc_period(ts: str | Column) -> Column:
    """The UTC month of an instant as 'YYYY-MM', null for null."""
    day = utc_date(ts)
    return F.concat(F.lpad(F.year(day).cast("string"), 4, "0"), F.lit("-"),
                    F.lpad(F.month(day).cast("string"), 2, "0"))


def month_floor(ts: str | Column) -> Column:
    """The first day of the UTC month of an instant, as a date."""
    return F.trunc(utc_date(ts), "month")


def in_outage(ts: str | Column, windows: Iterable[tuple[datetime | None, datetime | None]]) -> Column:
    """True when the instant lies in one of the half-open [start, end) windows."""
    t = _col(ts)
    test = F.lit(False)
    for start, end in windows:
        cond = F.lit(True)
        if start is not None:
            cond = cond & (t >= F.lit(start))
        if end is not None:
            cond = cond & (t < F.lit(end))
        test = test | cond
    return test


def first_id(instant: datetime) -> str:
    """A text before all document ids inserted from an instant on and after all earlier ones."""
    return f"{math.ceil(instant.timestamp()):08x}"


def insertion_time(doc_id: str | Column) -> Column:
    """Insertion instant of a document: the first eight hex digits of its id
    are whole seconds since 1970."""
    seconds = F.conv(F.substring(_col(doc_id), 1, 8), 16, 10).cast("long")
    return F.timestamp_seconds(seconds)

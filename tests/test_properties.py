"""Column expressions against direct Python versions on generated inputs:
emoji spans, UTC months, yen rounding, amount bands and month selection."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from livetally.constants import TIER_BANDS
from livetally.functions.money import tier_by_band, to_yen
from livetally.functions.text import CUSTOM_EMOJI_SPAN, REPLACEMENT, replace_custom_emoji
from livetally.functions.time import utc_period
from livetally.operators.months import select_months

FEW = settings(max_examples=6, deadline=None)

# Generated text for the test: emoji marks mixed with letters, line breaks,
# carriage returns and wide characters.
pieces = st.sampled_from(["\ufff9", "\ufffb", "a", "Z", " ", "\n", "\r", "\u3042", "\U0001f600", "\u3000"])
messages = st.lists(st.lists(pieces, max_size=12).map("".join), min_size=1, max_size=60)


@FEW
@given(messages)
def test_emoji_spans_match_python(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "m string")
    got = [r.b for r in df.select(replace_custom_emoji("m").alias("b")).collect()]
    assert got == [re.sub(CUSTOM_EMOJI_SPAN, REPLACEMENT, t) for t in texts]


instants = st.lists(
    st.integers(min_value=-2_000_000_000_000_000, max_value=4_000_000_000_000_000), min_size=1, max_size=80
)


@FEW
@given(instants)
def test_utc_period_matches_python(spark, micros):
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    stamps = [epoch + timedelta(microseconds=m) for m in micros]
    df = spark.createDataFrame([(t,) for t in stamps], "t timestamp")
    got = [r.p for r in df.select(utc_period("t").alias("p")).collect()]
    assert got == [f"{t.year:04d}-{t.month:02d}" for t in stamps]


amounts = st.lists(
    st.tuples(
        st.floats(min_value=0, max_value=1e6, allow_nan=False, width=32),
        st.floats(min_value=0, max_value=1e3, allow_nan=False),
    ),
    min_size=1,
    max_size=80,
)


@FEW
@given(amounts)
def test_yen_rounds_half_to_even_per_row(spark, rows):
    df = spark.createDataFrame(rows, "amount float, rate double")
    got = [r.y for r in df.select(to_yen("amount", "rate").alias("y")).collect()]
    want = [int(np.rint(np.float64(np.float32(a)) * r)) for a, r in rows]
    assert got == want


bands = st.lists(
    st.tuples(st.sampled_from(["JPY", "USD", "EUR"]), st.floats(min_value=0, max_value=60000, width=32)),
    min_size=1,
    max_size=80,
)


def band_level(currency: str, amount: float):
    if currency not in TIER_BANDS:
        return None
    bounds, top = TIER_BANDS[currency]
    for level in range(len(bounds), 0, -1):
        if amount >= bounds[level - 1]:
            return level if level < len(bounds) or amount <= top else None
    return None


@FEW
@given(bands)
def test_amount_bands_match_python(spark, rows):
    df = spark.createDataFrame(rows, "currency string, amount float")
    _, level = tier_by_band("currency", "amount")
    got = [r.l for r in df.select(level.alias("l")).collect()]
    assert got == [band_level(c, float(np.float32(a))) for c, a in rows]


@settings(max_examples=200, deadline=None)
@given(
    st.datetimes(min_value=datetime(2021, 1, 1), max_value=datetime(2024, 12, 31)),
    st.integers(min_value=-1, max_value=30),
    st.booleans(),
)
def test_month_selection_matches_enumeration(now, recent, skip_current):
    now = now.replace(tzinfo=timezone.utc)
    history = datetime(2021, 1, 15, 5, 15, 33, 293000, tzinfo=timezone.utc)
    months = select_months(now, recent, skip_current, history)

    def shift(t, k):
        y, m = divmod(t.year * 12 + t.month - 1 - k, 12)
        day = min(t.day, [31, 29 if (y % 4 == 0 and y % 100) or y % 400 == 0 else 28, 31, 30, 31, 30,
                          31, 31, 30, 31, 30, 31][m])
        return t.replace(year=y, month=m + 1, day=day)

    start = history if recent < 0 else shift(now, recent).replace(day=1, hour=0, minute=0, second=0,
                                                                  microsecond=0)
    limit = shift(now, 1) if skip_current else now
    want = []
    lo = start
    while lo < limit:
        y, m = divmod(lo.year * 12 + lo.month, 12)
        hi = datetime(y, m + 1, 1, tzinfo=timezone.utc)
        want.append((f"{lo.year:04d}-{lo.month:02d}", lo, hi))
        lo = hi
    assert months == want
    assert all(a[2] == b[1] for a, b in zip(months, months[1:]))

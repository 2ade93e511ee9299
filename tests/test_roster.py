"""Channel, roster and panel jobs against their DuckDB statements; the
cohort trend against a direct least-squares fit."""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pytest


def _polyfit_rows(split_rows):
    by_cohort = {}
    for r in split_rows:
        by_cohort.setdefault(r.cohort, []).append(r)
    want = {}
    for cohort, rows in by_cohort.items():
        x = np.array([float(r.subscriptionCount) for r in rows])
        y = np.array([float(r.uniqueChatters) for r in rows])
        if len(set(x)) < 3:
            fitted = [None] * len(rows)
        else:
            coef = np.polyfit(x, y, 2)
            fitted = list(np.polyval(coef, x))
        for r, f in zip(rows, fitted):
            want[(cohort, r.channelId)] = f
    return want


def test_quadratic_trend_exact_on_parabola(spark):
    from livetally.operators.roster import quadratic_trend

    xs = [1_000_000 * i + 7 for i in range(1, 9)]
    rows = [("a", x, 3.0 + 2e-6 * x + 5e-12 * x * x) for x in xs] + [("b", 5, 1.0), ("b", 5, 2.0), ("b", 6, 3.0)]
    df = spark.createDataFrame(rows, "g string, x long, y double")
    got = {(r.g, r.x): r.fitted for r in quadratic_trend(df, "g", "x", "y").collect()}
    for g, x, y in rows:
        if g == "a":
            assert got[(g, x)] == pytest.approx(y, rel=1e-9)
        else:
            assert got[(g, x)] is None

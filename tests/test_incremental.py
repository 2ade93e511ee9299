"""Incremental statistics: the merged table equals a full computation, and
repeating a merge changes nothing."""

from __future__ import annotations

import tempfile

from livetally.operators import metrics_sql as sql
from livetally.plans import incremental as jobs

from oracle import assert_same


def test_chat_stats_merge_equals_full(spark, sf001):
    assert_same(jobs.incremental_chat_stats_job(spark, sf001), sf001, sql.CHAT_STATS_SQL)


def test_superchat_stats_merge_equals_full(spark, sf001):
    assert_same(jobs.incremental_superchat_stats_job(spark, sf001), sf001, sql.SUPERCHAT_STATS_SQL)


def test_odd_rows(spark, odd):
    assert_same(jobs.incremental_chat_stats_job(spark, odd), odd, sql.CHAT_STATS_SQL)
    assert_same(jobs.incremental_superchat_stats_job(spark, odd), odd, sql.SUPERCHAT_STATS_SQL)

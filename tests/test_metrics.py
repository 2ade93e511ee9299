"""Monthly metric jobs against their DuckDB statements."""

from __future__ import annotations

import pytest

from livetally.operators import metrics_sql as sql
from livetally.plans import metrics as jobs

from oracle import assert_same

CASES = [
    (jobs.chat_stats_job, sql.CHAT_STATS_SQL),
    (jobs.chat_activity_job, sql.CHAT_ACTIVITY_SQL),
    (jobs.member_activity_job, sql.MEMBER_ACTIVITY_SQL),
    (jobs.banned_chatter_counts_job, sql.BANNED_CHATTER_COUNTS_SQL),
    (jobs.deleted_chat_counts_job, sql.DELETED_CHAT_COUNTS_SQL),
    (jobs.superchat_stats_job, sql.SUPERCHAT_STATS_SQL),
    (jobs.superchat_totals_job, sql.SUPERCHAT_TOTALS_SQL),
    (jobs.most_frequent_job, sql.MOST_FREQUENT_SQL),
    (jobs.join_period_stats_job, sql.JOIN_PERIOD_STATS_SQL),
    (jobs.count_events_job, sql.COUNT_EVENTS_SQL),
    (jobs.assign_period_job, sql.ASSIGN_PERIOD_SQL),
    (jobs.member_retention_job, sql.MEMBER_RETENTION_SQL),
    (jobs.revenue_by_currency_job, sql.REVENUE_BY_CURRENCY_SQL),
    (jobs.moderation_response_time_job, sql.MODERATION_RESPONSE_TIME_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statement(spark, sf001, job, statement):
    assert_same(job(spark, sf001), sf001, statement)


@pytest.mark.parametrize("job,statement", CASES[:6], ids=[c[0].__name__ for c in CASES[:6]])
def test_odd_rows(spark, odd, job, statement):
    assert_same(job(spark, odd), odd, statement)


def test_chat_stats_laws(spark, sf001):
    rows = jobs.chat_stats_job(spark, sf001).collect()
    assert rows
    for r in rows:
        assert r.uniqueMembers <= r.memberChats <= r.chats
        assert r.uniqueMembers <= r.uniqueChatters <= r.chats


@pytest.mark.parametrize("job,statement", CASES[-3:], ids=[c[0].__name__ for c in CASES[-3:]])
def test_own_queries_on_odd_rows(spark, odd, job, statement):
    assert_same(job(spark, odd), odd, statement)


def test_next_period_crosses_years(spark):
    from livetally.operators.audience import next_period

    df = spark.createDataFrame([("2021-12",), ("2022-01",)], "p string")
    assert [r.n for r in df.select(next_period("p").alias("n")).collect()] == ["2022-01", "2022-02"]


def test_retention_bounded_by_members(spark, sf001):
    rows = jobs.member_retention_job(spark, sf001).collect()
    assert rows and all(0 <= r.retainedNextMonth <= r.members for r in rows)
    assert any(r.retainedNextMonth > 0 for r in rows)


def test_response_time_median_of_a_busy_month(spark):
    from datetime import datetime, timedelta, timezone

    from livetally.operators.moderation import moderation_response_time

    # Made-up chats and deletions for the test: four chats deleted after 1, 2, 3 and 10
    # minutes (one of them twice, the later deletion ignored), one retracted, one undated.
    t0 = datetime(2022, 6, 1, tzinfo=timezone.utc)
    chats = spark.createDataFrame(
        [(f"c{i}", t0, "ch", "2022-06") for i in range(6)] + [("c0", t0, "ch", "2022-06")],
        "id string, timestamp timestamp, channelId string, period string",
    )
    deletions = spark.createDataFrame(
        [("c0", t0 + timedelta(minutes=1), False), ("c0", t0 + timedelta(minutes=9), False),
         ("c1", t0 + timedelta(minutes=2), False), ("c2", t0 + timedelta(minutes=3), False),
         ("c3", t0 + timedelta(minutes=10), False), ("c4", t0 + timedelta(minutes=4), True),
         ("c5", None, False)],
        "id string, timestamp timestamp, retracted boolean",
    )
    row = moderation_response_time(chats, deletions).first()
    assert (row.deletedChats, row.medianMinutes, row.maxMinutes) == (4, 2.5, 10.0)

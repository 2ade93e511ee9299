"""Physical plan checks: no Python evaluation anywhere, filters and month
folders pruned at the scan, small tables broadcast, no Expand for distinct
counts, and results independent of the number of shuffle partitions."""

from __future__ import annotations

import contextlib
import io

import pytest

from livetally.operators.editions import standard_chats, standard_superchats
from livetally.plans import documents, editions, metrics
from livetally.sources.documents import Sources

from oracle import spark_rows


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_chat_stats_plan(spark, sf0001):
    plan = plan_of(metrics.compute_chat_stats(Sources(spark, sf0001)))
    assert "Expand" not in plan
    assert "GreaterThanOrEqual(timestamp," in plan
    assert "ReadSchema: struct<_id:string,timestamp:timestamp,authorChannelId:string,message:string," \
           "membership:string,originChannelId:string>" in plan


def test_rate_table_is_broadcast(spark, sf0001):
    assert "BroadcastHashJoin" in plan_of(documents.convert_currency_job(spark, sf0001))


def test_month_pattern_prunes_folders(spark, sf0001):
    plan = plan_of(editions.scan_periods_job(spark, sf0001))
    assert "PartitionFilters: [isnotnull(period" in plan and "RLIKE" in plan.upper()
    assert "ReadSchema: struct<authorChannelId:string,membership:string,channelId:string>" in plan


def test_months_are_appended_alone(spark, sf0001):
    stats = {name: spark_rows(metrics.chat_stats_job(spark, sf0001, **months)) for name, months in (
        ("all", {}), ("one", {"first": "2022-05"}), ("two", {"first": "2022-05", "last": "2022-06"}))}
    for name, months in (("one", {"2022-05"}), ("two", {"2022-05", "2022-06"})):
        assert stats[name] == [row for row in stats["all"] if months & set(map(str, row))]


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = spark_rows(metrics.compute_chat_stats(Sources(spark, sf0001)))
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = spark_rows(metrics.compute_chat_stats(Sources(spark, sf0001)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == many and one

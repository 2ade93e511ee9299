"""Monthly releases and the ingest of JSON-lines exports."""

from __future__ import annotations

import json

from livetally.operators import metrics
from livetally.operators.documents_sql import SALT
from livetally.operators.months import select_months
from livetally.plans import editions as jobs
from livetally.plans.metrics import compute_chat_stats, compute_superchat_stats
from livetally.sources.documents import Sources

RELEASED = ("2022-08", "2022-09")


def joined_stats(src: Sources):
    return metrics.join_period_stats(compute_chat_stats(src), compute_superchat_stats(src))


def test_export_values_keep_their_kind(spark, tmp_path):
    # Made-up export lines for the test.
    base = {"timestamp": {"$date": "2022-03-01T00:00:00.123Z"}, "authorChannelId": "a", "originVideoId": "v", "originChannelId": "c"}
    cases = [
        {"message": 8888}, {"message": "8888 "}, {"message": ""}, {}, {"message": None}, {"message": {"text": "x"}},
        {"message": "null", "membership": None}, {"message": "new", "membership": "new"},
        {"message": "lost", "membership": "new", "timestamp": {"$date": "2022-01-21T00:00:00.000Z"}},
    ]
    lines = [json.dumps({"_id": f"{n:024x}", "id": str(n), **base, **case}) for n, case in enumerate(cases)]
    (tmp_path / "exports").mkdir()
    (tmp_path / "exports" / "chats.json").write_text("\n".join(lines + lines[:3]) + "\n")
    found = jobs.ingest_exports(spark, str(tmp_path / "exports"), out=str(tmp_path / "raw")).collect()
    expected = {"8888 ": "non-member", "": "non-member", "null": None, "new": "new", "lost": "unknown"}
    assert {r.body: r.membership for r in found} == expected and len(found) == 5
    assert {r.period for r in found} == {"2022-03", "2022-01"}
    assert {r.timestamp.microsecond for r in found} == {123000, 0}


def test_released_documents_are_shuffled_once_and_by_time(spark, sf0001):
    from livetally.operators import editions

    src, months = Sources(spark, sf0001), select_months(jobs.RUN_NOW, -1, False)
    for rows in (editions.chats_of_months(src.chat_docs, months), editions.superchats_of_months(src.superchat_docs, months)):
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange") == plan.count("Exchange rangepartitioning(timestamp") == 1


def test_only_documents_with_copies_are_shuffled(spark, sf0001):
    from livetally.operators import editions

    src, months = Sources(spark, sf0001), select_months(jobs.RUN_NOW, -1, False)
    once = {"chat_docs": (editions.raw_chats, editions.chats_of_months), "superchat_docs": (editions.raw_superchats, editions.superchats_of_months)}
    for table, (raw, shuffled) in once.items():
        docs = getattr(src, table)
        docs = docs.union(docs.where("_id < '62'"))
        single, several = editions.by_copies(docs)
        assert "Exchange hash" not in (plan := single._jdf.queryExecution().executedPlan().toString()) and "Exchange range" not in plan
        assert 0 < several.select("_id").distinct().count() < docs.select("_id").distinct().count()
        assert editions.by_copies(docs, few=0)[0] is None
        expected = sorted(map(str, shuffled(docs, months).collect()))
        assert sorted(map(str, raw(docs, months).collect())) == sorted(map(str, raw(docs, months, few=0).collect())) == expected


def test_exports_are_parsed_once(spark, tmp_path, monkeypatch):
    # Made-up export lines for the test.
    from pyspark.sql import functions as F

    base = {"timestamp": {"$date": "2022-03-01T00:00:00.123Z"}, "authorChannelId": "a", "originVideoId": "v", "originChannelId": "c"}
    (tmp_path / "exports").mkdir()
    lines = [json.dumps({"_id": f"{n:024x}", "id": str(n), "message": "x", **base}) for n in range(20)]
    (tmp_path / "exports" / "chats.json").write_text("\n".join(lines + lines[:3]) + "\n")
    parsed, read = spark.sparkContext.accumulator(0), jobs.read_keyed_chat_exports

    @F.udf("string")
    def counted(text):
        parsed.add(1)
        return text

    monkeypatch.setattr(jobs, "read_keyed_chat_exports", lambda *args: read(*args).withColumn("message", counted("message")))
    assert jobs.ingest_exports(spark, str(tmp_path / "exports"), out=str(tmp_path / "raw")).count() == 20
    assert parsed.value == 23

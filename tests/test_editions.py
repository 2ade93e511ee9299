"""Edition jobs against their DuckDB statements, and the storage steps they
promise: month replacement, empty months, reruns and schema checks."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from livetally import schemas
from livetally.operators import editions_sql as sql
from livetally.operators.months import select_months
from livetally.plans import editions as jobs

from oracle import assert_same, spark_rows

CASES = [
    (jobs.ingest_chat_months_job, sql.INGEST_CHAT_MONTHS_SQL),
    (jobs.ingest_superchat_months_job, sql.INGEST_SUPERCHAT_MONTHS_SQL),
    (jobs.ingest_moderation_snapshots_job, sql.INGEST_MODERATION_SNAPSHOTS_SQL),
    (jobs.refresh_months_job, sql.REFRESH_MONTHS_SQL),
    (jobs.promote_complete_edition_job, sql.PROMOTE_COMPLETE_EDITION_SQL),
    (jobs.scan_periods_job, sql.SCAN_PERIODS_SQL),
    (jobs.scan_month_range_job, sql.SCAN_MONTH_RANGE_SQL),
    (jobs.publish_chats_job, sql.PUBLISH_CHATS_SQL),
    (jobs.publish_superchats_job, sql.PUBLISH_SUPERCHATS_SQL),
    (jobs.publish_bans_job, sql.PUBLISH_BANS_SQL),
    (jobs.publish_deletions_job, sql.PUBLISH_DELETIONS_SQL),
    (jobs.publish_standard_edition_job, sql.PUBLISH_STANDARD_EDITION_SQL),
    (jobs.stats_from_standard_job, sql.STATS_FROM_STANDARD_SQL),
    (jobs.build_editions_job, sql.BUILD_EDITIONS_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_matches_statement(spark, sf001, job, statement):
    assert_same(job(spark, sf001), sf001, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_odd_rows(spark, odd, job, statement):
    assert_same(job(spark, odd), odd, statement)


def utc(*parts):
    return datetime(*parts, tzinfo=timezone.utc)


def test_month_selection():
    def periods(now, recent, skip):
        return [m[0] for m in select_months(now, recent, skip)]

    assert periods(utc(2022, 10, 5), 2, True) == ["2022-08", "2022-09"]
    assert periods(utc(2022, 10, 5), 1, False) == ["2022-09", "2022-10"]
    months = select_months(utc(2022, 7, 10, 12), -1, True)
    assert months[0][0] == "2021-01" and months[-1][0] == "2022-06" and len(months) == 18
    assert months[0][1] == utc(2021, 1, 15, 5, 15, 33, 293000) and months[0][2] == utc(2021, 2, 1)
    assert periods(utc(2022, 3, 31), 1, False) == ["2022-02", "2022-03"]
    assert periods(utc(2022, 10, 1), 0, True) == []


def test_promote_rejects_wrong_schema(spark, sf0001):
    root = tempfile.mkdtemp(prefix="editions-")
    jobs.build_raw(spark, jobs._src(spark, sf0001), f"{root}/raw")
    bad = spark.read.parquet(f"{root}/raw/ban_events").withColumn("timestamp", F.col("timestamp").cast("string"))
    bad.write.mode("overwrite").parquet(f"{root}/raw-bad/ban_events")
    spark.read.parquet(f"{root}/raw/deletion_events").write.parquet(f"{root}/raw-bad/deletion_events")
    for table in ("chats", "superchats"):
        spark.read.parquet(f"{root}/raw/{table}").write.partitionBy("period").parquet(f"{root}/raw-bad/{table}")
    with pytest.raises(ValueError):
        jobs.promote(spark, f"{root}/raw-bad", f"{root}/complete")


def test_standard_has_no_text_or_names(spark, sf0001):
    chats = jobs.publish_chats_job(spark, sf0001)
    superchats = jobs.publish_superchats_job(spark, sf0001)
    for df in (chats, superchats):
        assert not {"id", "authorName", "body", "membership", "color"} & set(df.columns)


def test_standard_bans_join_standard_chats(spark, sf0001):
    chats = jobs.publish_chats_job(spark, sf0001).select("authorChannelId", "videoId").distinct()
    bans = jobs.publish_bans_job(spark, sf0001).select("authorChannelId", "videoId").distinct()
    assert bans.count() > 0
    assert bans.join(chats, ["authorChannelId", "videoId"]).count() > 0


def test_build_editions_counts_agree(spark, sf0001):
    rows = {(r.edition, r.target): r.rows for r in jobs.build_editions_job(spark, sf0001).collect()}
    for target in ("chats", "superchats", "ban_events", "deletion_events"):
        assert rows[("raw", target)] == rows[("complete", target)] == rows[("standard", target)]
    assert spark_rows(jobs.build_editions_job(spark, sf0001).where("edition = 'elements'")) == sorted(
        [("elements", k[1], v) for k, v in rows.items() if k[0] == "elements"], key=lambda r: tuple(map(str, r)))


def test_coarser_standard_options(spark):
    from livetally.operators import privacy

    # Made-up rows for the test.
    t = datetime(2022, 6, 1, 12, 34, 56, 789000, tzinfo=timezone.utc)
    chats = spark.createDataFrame([(t, "a", "v", "c", "new", "hi")],
                                  "timestamp timestamp, authorChannelId string, videoId string, channelId string, "
                                  "membership string, body string")
    row = privacy.publish_chats(chats, "s", coarsen="hour").first()
    assert row.timestamp.replace(tzinfo=None) == datetime(2022, 6, 1, 12) and row.bodyLength == 2
    deletions = spark.createDataFrame([(t, "ab", False, "v", "c")], schemas.DELETIONS)
    assert privacy.publish_deletions(deletions).first().id == "ab"
    hashed = privacy.publish_deletions(deletions, deletion_salt="c", coarsen="day").first()
    assert hashed.id == "a9993e364706816aba3e25717850c26c9cd0d89d"
    assert hashed.timestamp.replace(tzinfo=None) == datetime(2022, 6, 1)


def test_build_editions_rerun_yields_the_same_editions(spark, sf0001):
    out = tempfile.mkdtemp(prefix="editions-")
    first = spark_rows(jobs.build_editions_job(spark, sf0001, out=out))
    chats = spark_rows(spark.read.parquet(f"{out}/standard/chats"))
    assert spark_rows(jobs.build_editions_job(spark, sf0001, out=out)) == first
    assert spark_rows(spark.read.parquet(f"{out}/standard/chats")) == chats


def test_month_pattern_reaches_every_edition(spark, sf0001):
    rows = jobs.build_editions_job(spark, sf0001, pattern="2022-06").collect()
    counts = {(r.edition, r.target): r.rows for r in rows}
    assert 0 < counts["complete", "chats"] == counts["standard", "chats"] < counts["raw", "chats"]


def test_publishing_needs_a_salt(spark, sf0001, monkeypatch):
    monkeypatch.delenv("LIVETALLY_SALT")
    for job in (jobs.publish_chats_job, jobs.publish_bans_job, jobs.build_editions_job):
        with pytest.raises(ValueError, match="salt"):
            job(spark, sf0001)


def test_no_selected_month_gives_no_rows(spark, sf0001):
    before_history = datetime(2020, 1, 1, tzinfo=timezone.utc)
    assert jobs.ingest_chat_months_job(spark, sf0001, now=before_history, recent=-1).count() == 0

"""Row-level jobs against their DuckDB statements, and the laws they keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from livetally.operators import documents_sql as sql
from livetally.plans import documents as jobs

from oracle import assert_same

CASES = [
    (jobs.conform_chats_job, sql.CONFORM_CHATS_SQL),
    (jobs.conform_superchats_job, sql.CONFORM_SUPERCHATS_SQL),
    (jobs.conform_bans_job, sql.CONFORM_BANS_SQL),
    (jobs.conform_deletions_job, sql.CONFORM_DELETIONS_SQL),
    (jobs.mask_outage_windows_job, sql.MASK_OUTAGE_WINDOWS_SQL),
    (jobs.replace_custom_emoji_job, sql.REPLACE_CUSTOM_EMOJI_SQL),
    (jobs.flatten_message_runs_job, sql.FLATTEN_MESSAGE_RUNS_SQL),
    (jobs.convert_currency_job, sql.CONVERT_CURRENCY_SQL),
    (jobs.normalize_currency_job, sql.NORMALIZE_CURRENCY_SQL),
    (jobs.decode_tier_job, sql.DECODE_TIER_SQL),
    (jobs.weigh_impact_job, sql.WEIGH_IMPACT_SQL),
    (jobs.measure_body_length_job, sql.MEASURE_BODY_LENGTH_SQL),
    (jobs.tier_by_amount_job, sql.TIER_BY_AMOUNT_SQL),
    (jobs.tier_consistency_job, sql.TIER_CONSISTENCY_SQL),
    (jobs.check_rate_coverage_job, sql.CHECK_RATE_COVERAGE_SQL),
    (jobs.flag_membership_job, sql.FLAG_MEMBERSHIP_SQL),
    (jobs.membership_tenure_job, sql.MEMBERSHIP_TENURE_SQL),
    (jobs.flag_deleted_job, sql.FLAG_DELETED_SQL),
    (jobs.flag_banned_job, sql.FLAG_BANNED_SQL),
    (jobs.first_ban_events_job, sql.FIRST_BAN_EVENTS_SQL),
    (jobs.first_deletion_events_job, sql.FIRST_DELETION_EVENTS_SQL),
    (jobs.pseudonymize_authors_job, sql.PSEUDONYMIZE_AUTHORS_SQL),
    (jobs.validate_chat_documents_job, sql.VALIDATE_CHAT_DOCUMENTS_SQL),
    (jobs.late_document_counts_job, sql.LATE_DOCUMENT_COUNTS_SQL),
]

IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_matches_statement(spark, sf001, job, statement):
    assert_same(job(spark, sf001), sf001, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_odd_rows(spark, odd, job, statement):
    assert_same(job(spark, odd), odd, statement)


def test_emoji_spans(spark):
    from livetally.functions.text import replace_custom_emoji

    o, c, r = "\ufff9", "\ufffb", "\ufffd"
    # Made-up messages for the test: emoji spans closed, open, empty and broken.
    cases = {
        f"a{o}x{c}b{o}y{c}": f"a{r}b{r}",
        f"{o}{c}z{c}": r,
        f"{o}x\ry{c}": r,
        f"{o}x\ny{c}": f"{o}x\ny{c}",
        f"{o}{c}": f"{o}{c}",
        f"{o}open": f"{o}open",
        "": "",
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "message string")
    got = {row.message: row.body for row in df.select("message", replace_custom_emoji("message").alias("body")).collect()}
    assert got.pop(None) is None
    assert got == cases


def test_flatten_runs_rejects_empty_run(spark):
    from livetally.functions.text import flatten_runs
    from livetally import schemas

    # Made-up message runs for the test.
    good = [("a", [("a", None), (None, ("E", None)), (None, ("C", False))]), ("b", [])]
    df = spark.createDataFrame(good, schemas.MESSAGE_RUNS)
    rows = {r.id: r.text for r in df.select("id", flatten_runs("runs").alias("text")).collect()}
    assert rows == {"a": "aE\ufffd", "b": ""}
    bad = spark.createDataFrame([("c", [(None, None)])], schemas.MESSAGE_RUNS)
    with pytest.raises(Exception):
        bad.select(flatten_runs("runs")).collect()


def test_pseudonym_example(spark):
    from livetally.functions.privacy import pseudonym

    row = spark.createDataFrame([("ab",)], "v string").select(pseudonym("v", "c").alias("h")).first()
    assert row.h == "a9993e364706816aba3e25717850c26c9cd0d89d"


def test_yen_rounding(spark):
    from livetally.functions.money import to_yen

    df = spark.createDataFrame([(5.0, 110.79504), (200.5, 1.0), (2.5, 1.0), (3.0, 0.0), (1.0, None)],
                               "amount float, rate double")
    got = [r.y for r in df.select(to_yen("amount", "rate").alias("y")).collect()]
    assert got == [554, 200, 2, 0, None]


def test_outage_boundaries(spark):
    from datetime import datetime, timezone

    from livetally.operators.conform import masked_membership

    def utc(text):
        return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)

    cases = [
        ("2021-03-13 21:23:13.999", "unknown"),
        ("2021-03-13 21:23:14.000", "non-member"),
        ("2022-01-20 23:47:21.028", "non-member"),
        ("2022-01-20 23:47:21.029", "unknown"),
        ("2022-01-22 06:07:07.304", "unknown"),
        ("2022-01-22 06:07:07.305", "non-member"),
    ]
    df = spark.createDataFrame([(utc(t), None) for t, _ in cases], "timestamp timestamp, membership string")
    got = [r.m for r in df.select(masked_membership("membership", "timestamp").alias("m")).collect()]
    assert got == [want for _, want in cases]


def test_approx_chat_stats_error(spark, sf001):
    from livetally.plans import metrics as metric_jobs

    approx = jobs.approx_chat_stats_job(spark, sf001).alias("a")
    exact = metric_jobs.chat_stats_job(spark, sf001).alias("e")
    rows = approx.join(exact, ["channelId", "period"]).select(
        "a.chats", "e.chats", "a.memberChats", "e.memberChats",
        F.col("a.uniqueChatters").alias("ac"), F.col("e.uniqueChatters").alias("ec"),
        F.col("a.uniqueMembers").alias("am"), F.col("e.uniqueMembers").alias("em"),
    ).collect()
    assert rows and len(rows) == exact.count() == approx.count()
    close = 0
    for r in rows:
        assert r[0] == r[1] and r[2] == r[3]
        for est, want in ((r.ac, r.ec), (r.am, r.em)):
            if want == 0:
                assert est == 0
            assert abs(est - want) <= 0.15 * want
        assert r.am <= 1.15 * r[2]
        close += abs(r.ac - r.ec) <= 0.05 * r.ec and abs(r.am - r.em) <= 0.05 * r.em
    assert close >= 0.95 * len(rows)


def test_validation_passes_valid_documents_on(spark, odd):
    import tempfile

    from livetally import schemas
    from livetally.sources.documents import Sources

    out = tempfile.mkdtemp(prefix="validated-")
    problems = jobs.validate_chat_documents_job(spark, odd, out=out)
    valid = spark.read.schema(schemas.CHAT_DOCS).parquet(f"{out}/valid")
    docs = Sources(spark, odd).chat_docs
    rejected = problems.where("problem != 'repeated'").select("_id").distinct()
    assert valid.count() == valid.select("_id").distinct().count()
    assert valid.join(rejected, "_id").count() == 0
    assert valid.count() + rejected.count() == docs.select("_id").distinct().count()
    assert valid.exceptAll(docs.distinct()).count() == 0

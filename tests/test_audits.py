"""Languages, catchphrases, text limits, label outages and exposure against
DuckDB statements and direct computations."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from livetally.operators import community_sql, documents_sql, exposure, language, money, outages
from livetally.plans import community, documents

from oracle import assert_same, spark_rows

CASES = [
    (community.audience_languages_job, community_sql.AUDIENCE_LANGUAGES_SQL),
    (community.channel_catchphrases_job, community_sql.CHANNEL_CATCHPHRASES_SQL),
    (documents.overlong_superchats_job, documents_sql.OVERLONG_SUPERCHATS_SQL),
    (documents.find_label_outages_job, documents_sql.FIND_LABEL_OUTAGES_SQL),
    (documents.reidentification_risk_job, documents_sql.REIDENTIFICATION_RISK_SQL),
]
START = datetime(2022, 3, 1, tzinfo=timezone.utc)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_statement(spark, request, folder, job, statement):
    path = request.getfixturevalue(folder)
    assert_same(job(spark, path), path, statement)


def test_viewers_keep_one_script_everywhere(spark):
    # Made-up chats: a writes kana twice and Latin twice, b only signs.
    texts = [("a", "c1", "かな"), ("a", "c2", "漢字とかな"), ("a", "c2", "hello"), ("a", "c2", "É"), ("b", "c1", "!!"), ("b", "c1", "")]
    chats = spark.createDataFrame([(*t, "2022-03") for t in texts], "authorChannelId string, channelId string, body string, period string")
    found = language.audience_languages(chats.withColumn("script", language.script_of("body")))
    assert spark_rows(found) == [("c1", "2022-03", "kana", 1, 1), ("c1", "2022-03", "none", 1, 2), ("c2", "2022-03", "kana", 1, 3)]


def test_phrases_split_at_any_white_space(spark):
    row = spark.createDataFrame([("　GG  wp gg\n\u0085É ",)], "body string").select(language.phrases_of("body")).first()
    assert row[0] == ["gg", "wp", "É"]


def test_a_single_channel_has_no_catchphrases(spark):
    chats = spark.createDataFrame([("c", "a", "hello there")], "channelId string, authorChannelId string, body string")
    assert language.channel_catchphrases(chats).count() == 0


def test_text_limit_depends_on_the_amount(spark):
    rows = [("1", "JPY", 100.0, "x"), ("2", "JPY", 100.0, None), ("3", "JPY", 200.0, "x" * 50), ("4", "USD", 2.0, "😀" * 51), ("5", "EUR", 2.0, "x" * 900)]
    found = money.overlong_superchats(spark.createDataFrame(rows, "_id string, currency string, amount float, body string"))
    assert spark_rows(found.select("_id", "bodyLength", "maxLength")) == [("1", 1, 0), ("4", 51, 50)]


def direct_outages(labels: list[bool], span: int, fewest: int) -> list[tuple[int, int, int]]:
    found: list[list[int]] = []
    for first in range(len(labels) - span + 1):
        if sum(labels[first : first + span]) < fewest:
            if found and first <= found[-1][1]:
                found[-1][1] = first + span - 1
            else:
                found.append([first, first + span - 1])
    return [(a, b, sum(labels[a : b + 1])) for a, b in found]


@pytest.mark.parametrize("block", [10, 37, 10_000])
@pytest.mark.parametrize("seed", range(3))
def test_outages_reach_over_blocks(spark, seed, block):
    draw = random.Random(seed)
    labels = []
    while len(labels) < 900:
        share = draw.choice([0.05, 0.25, 0.9])
        labels += [draw.random() < share for _ in range(draw.randint(5, 80))]
    # Two chats share each timestamp, so the id decides their order.
    rows = [(f"{n:05}", START + timedelta(seconds=n // 2), "new" if labelled else None) for n, labelled in enumerate(labels)]
    draw.shuffle(rows)
    chats = spark.createDataFrame(rows, "_id string, timestamp timestamp, membership string")
    found = outages.find_label_outages(chats, span=10, fewest=3, block_chats=block)
    expected = direct_outages(labels, 10, 3)
    assert len(expected) > 3
    got = sorted((r.outageStart.timestamp(), r.outageEnd.timestamp(), r.chats, r.labelledChats) for r in found.collect())
    base = START.timestamp()
    assert got == [(base + a // 2, base + b // 2, b - a + 1, n) for a, b, n in expected]


def test_fewer_chats_than_a_span_are_no_outage(spark):
    rows = [(str(n), START, None) for n in range(199)]
    chats = spark.createDataFrame(rows, "_id string, timestamp timestamp, membership string")
    assert outages.find_label_outages(chats).count() == 0
    assert outages.find_label_outages(chats.limit(0)).count() == 0


def test_exposure_never_rises_with_coarser_times(spark):
    draw = random.Random(5)
    rows = [
        (START + timedelta(milliseconds=draw.randint(0, 10**7)), "2022-03", f"a{draw.randint(0, 60)}", "v", "c", draw.choice([None, True, False]), draw.randint(0, 9))
        for _ in range(800)
    ]
    chats = spark.createDataFrame(rows, "timestamp timestamp, period string, authorChannelId string, videoId string, channelId string, isMember boolean, bodyLength int")
    found = {r.precision: r for r in exposure.reidentification_risk(chats).collect()}
    ordered = [found[p] for p in exposure.PRECISIONS]
    assert all(r.chats == 800 and r.exposedChatters <= r.exposedChats for r in ordered)
    assert all(a.exposedChats >= b.exposedChats and a.exposedChatters >= b.exposedChatters for a, b in zip(ordered, ordered[1:]))
    assert ordered[0].exposedChats > ordered[-1].exposedChats


def test_exposure_shuffles_chats_once_for_all_precisions(spark):
    kind = "timestamp timestamp, period string, authorChannelId string, videoId string, channelId string, isMember boolean, bodyLength int"
    noon = START + timedelta(hours=12)
    rows = [(noon, "2022-03", author, "v", "c", None, 5) for author in (None, "a", "a")] + [(noon + timedelta(seconds=5), "2022-03", "b", "v", "c", None, 5)]
    found = exposure.reidentification_risk(spark.createDataFrame(rows, kind))
    # By what is seen on a day, by author and by month.
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") == 3
    assert {tuple(row)[1:] for row in found.collect()} == {
        (precision, 4, *((4, 3, 2) if precision in ("millisecond", "second") else (0, 3, 0))) for precision in ("millisecond", "second", "minute", "hour", "day")
    }

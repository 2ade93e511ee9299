"""Jobs about viewers, streams and spam against DuckDB statements and direct computations."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from livetally.operators import campaigns, community
from livetally.operators import community_sql as sql
from livetally.plans import community as jobs
from livetally.plans import metrics as metric_jobs

from oracle import assert_same

CASES = [
    (jobs.similar_channels_job, sql.SIMILAR_CHANNELS_SQL),
    (jobs.stream_highlights_job, sql.STREAM_HIGHLIGHTS_SQL),
    (jobs.membership_changes_job, sql.MEMBERSHIP_CHANGES_SQL),
    (jobs.viewer_lifetime_value_job, sql.VIEWER_LIFETIME_VALUE_SQL),
]

IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_matches_statement(spark, sf001, job, statement):
    assert_same(job(spark, sf001), sf001, statement)


@pytest.mark.parametrize("job,statement", CASES, ids=IDS)
def test_odd_rows(spark, odd, job, statement):
    assert_same(job(spark, odd), odd, statement)


def test_very_active_viewers_are_counted_once(spark):
    draw = random.Random(3)
    visits = [(f"v{v}", f"c{c:02}") for v in range(40) for c in draw.sample(range(30), draw.randint(1, 30))]
    _, pairs = community.shared_audiences(spark.createDataFrame(visits * 2, "authorChannelId string, channelId string"), active_channels=4)
    of = defaultdict(set)
    for viewer, channel in visits:
        of[channel].add(viewer)
    expected = {(a, b): len(of[a] & of[b]) for a in of for b in of if a < b and of[a] & of[b]}
    assert {(r.one, r.other): r.shared for r in pairs.collect()} == expected


def test_peaks_match_a_direct_count(spark):
    draw = random.Random(4)
    start = datetime(2022, 3, 1, tzinfo=timezone.utc)
    chats = [("c", f"v{draw.randint(0, 5)}", f"a{draw.randint(0, 9)}", start + timedelta(seconds=draw.randint(0, 3000))) for _ in range(600)]
    chats.append(("c", "alone", "a1", start))
    found = community.stream_highlights(spark.createDataFrame(chats, "channelId string, videoId string, authorChannelId string, timestamp timestamp")).collect()
    assert len(found) == 7
    for row in found:
        times = sorted((t, a) for _, v, a, t in chats if v == row.videoId)
        spans = [[a for t, a in times if s <= t < s + timedelta(minutes=5)] for s, _ in times]
        best = max(range(len(spans)), key=lambda k: (len(spans[k]), -k))
        assert (row.chats, row.peakChats, row.peakChatters) == (len(times), len(spans[best]), len(set(spans[best])))
        assert row.peakStart.astimezone(timezone.utc) == times[best][0]


def test_lifetime_value_adds_up_to_the_monthly_revenue(spark, sf001):
    by_age = defaultdict(lambda: [0, 0])
    for r in jobs.viewer_lifetime_value_job(spark, sf001).collect():
        months = int(r.cohort[:4]) * 12 + int(r.cohort[5:]) - 1 + r.age
        total = by_age[r.channelId, f"{months // 12}-{months % 12 + 1:02}"]
        total[0] += r.superChats
        total[1] += r.totalSC
        assert r.payers <= min(r.viewers, r.superChats) and r.age >= 0
    stats = metric_jobs.superchat_stats_job(spark, sf001).collect()
    assert {(r.channelId, r.period): [r.superChats, r.totalSC] for r in stats} == dict(by_age)


def runs(text: str) -> set[str]:
    return {text[k : k + 5] for k in range(len(text) - 4)}


def test_campaigns_match_all_pairs(spark):
    draw = random.Random(5)
    texts = []
    for _ in range(30):  # chains of texts that grow apart
        text = "".join(draw.choices("abcdefghij", k=draw.randint(22, 60)))
        for _ in range(draw.randint(1, 8)):
            texts.append(text)
            at = draw.randrange(len(text))
            text = text[:at] + draw.choice("xyz") + text[at + draw.randint(0, 1) :]
    texts += ["a" * 20, "a" * 45, "a" * 19]
    start = datetime(2022, 3, 1, tzinfo=timezone.utc)
    chats = [
        (f"{t[:7]} {t[7:]}".upper() if draw.random() < 0.3 else t, f"a{draw.randint(0, 9)}", f"v{draw.randint(0, 4)}", start + timedelta(seconds=n))
        for n, t in enumerate(texts * 3)
    ]
    group = {t: t for t in texts if len(t) >= 20}
    changed = True
    while changed:
        changed = False
        for a in group:
            for b in group:
                if 5 * len(runs(a) & runs(b)) >= 4 * len(runs(a) | runs(b)) and group[b] < group[a]:
                    group[a], changed = group[b], True
    expected = defaultdict(list)
    for body, author, video, at in chats:
        text = body.replace(" ", "").lower()
        if text in group:
            expected[group[text]].append((text, author, video, at))
    frame = spark.createDataFrame(chats, "body string, authorChannelId string, videoId string, timestamp timestamp")
    found = {r.campaign: (r.texts, r.chats, r.authors, r.videos) for r in campaigns.spam_campaigns(frame).collect()}
    distinct = lambda rows, k: len({row[k] for row in rows})
    assert found == {
        name: (distinct(rows, 0), len(rows), distinct(rows, 1), distinct(rows, 2)) for name, rows in expected.items() if distinct(rows, 2) >= 3
    }
    names = frame.select(campaigns.bare_text("body").alias("text")).where("length(text) >= 20").distinct()
    small = campaigns.linked_groups(campaigns.similar_texts(names, part_texts=3)).collect()  # many parts
    assert {r.node: r.group for r in small} == {t: g for t, g in group.items() if list(group.values()).count(g) > 1}


def log_loss(rows, risk) -> float:
    return -sum(math.log(risk(r) if r.moderated else 1 - risk(r)) for r in rows) / len(rows)


def test_risk_of_real_chats_is_calibrated(spark, sf001):
    rows = jobs.moderation_risk_job(spark, sf001).collect()
    assert rows and all(0 < r.risk < 1 for r in rows) and len({r[0] for r in rows}) == len(rows)
    share = sum(r.moderated for r in rows) / len(rows)
    assert log_loss(rows, lambda r: r.risk) <= 1.1 * log_loss(rows, lambda r: share)


def test_risk_is_learned_from_words(spark):
    from livetally.operators.risk import fit_risk

    # Made-up chats for the test: one word gets most messages deleted.
    draw = random.Random(6)
    start = datetime(2022, 1, 1, tzinfo=timezone.utc)
    chats = []
    for n in range(3000):
        bad = draw.random() < 0.3
        body = " ".join(draw.choices(["hello", "nice", "song", "lol", "wow"], k=3) + (["scamlink"] if bad else []))
        chats.append((body, start + timedelta(minutes=n), draw.random() < (0.8 if bad else 0.05)))
    rows = spark.createDataFrame(chats, "body string, timestamp timestamp, moderated boolean")
    add_risk = fit_risk(rows)
    found = {r.body: r.risk for r in add_risk(spark.createDataFrame([("wow scamlink",), ("wow",), ("",)], "body string")).collect()}
    assert found["wow scamlink"] > 0.6 and found["wow"] < 0.15 and 0 < found[""] < 1
    for none in (rows.limit(0), rows.where("not moderated")):
        assert 0 < fit_risk(none)(rows.limit(1)).first().risk < 1


def test_marked_chats_are_shuffled_before_the_learning_only(spark, sf001):
    plan = jobs.moderation_risk_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan

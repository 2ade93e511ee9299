"""Hand-built documents with hand-derived results for the semantic traps of
the monthly statistics: null labels, copies, undated and orphan moderation,
tie-breaking, rounding and truncation."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest

from livetally import schemas
from livetally.plans import metrics

# All ids, names and messages below are made up for the test.


def ts(day: int, month: int = 6, year: int = 2022, hour: int = 12):
    return datetime(year, month, day, hour, tzinfo=timezone.utc)


def hexid(n: int, inserted: datetime | None = None) -> str:
    seconds = int((inserted or ts(1)).timestamp())
    return f"{seconds:08x}{n:016x}"


@pytest.fixture(scope="module")
def folder(spark):
    root = tempfile.mkdtemp(prefix="golden-")
    chat = [
        # _id, timestamp, id, author, name, message, membership, mod, verified, owner, video, channel
        (hexid(1), ts(1), "c1", "a1", "A", "hi", None, False, False, False, "v1", "ch1"),
        (hexid(1), ts(1), "c1", "a1", "A", "hi", None, False, False, False, "v1", "ch1"),  # exact copy
        (hexid(2), ts(2), "c2", "a1", "A", "", "1 month", False, False, False, "v1", "ch1"),
        (hexid(3), ts(3), "c3", "a2", None, "yo", "member", False, False, False, "v1", "ch1"),
        (hexid(4), ts(4), "c4", "a3", "C", None, "new", False, False, False, "v1", "ch1"),  # no message
        (hexid(5), ts(5), "c5", "a3", "C", "x", "non-member", False, False, False, "v2", "ch2"),
        (hexid(6), ts(21, 1, 2022), "c6", "a4", "D", "y", "new", False, False, False, "v3", "ch2"),  # outage
        (hexid(7), ts(1, 1, 2021), "c7", "a4", "D", "z", None, False, False, False, "v3", "ch2"),  # too early
    ]
    spark.createDataFrame(chat, schemas.CHAT_DOCS).write.parquet(f"{root}/chat_docs.parquet")
    bans = [
        (hexid(11), ts(2), "a1", "v1", "ch1"),
        (hexid(12), ts(2), "a1", "v1", "ch1"),  # a second moderator
        (hexid(13), None, "a2", "v1", "ch1"),  # undated: never counted
        (hexid(14), ts(2, 7), "a2", "v1", "ch1"),  # July: ch1 has no July chats
    ]
    spark.createDataFrame(bans, schemas.BAN_DOCS).write.parquet(f"{root}/ban_docs.parquet")
    deletions = [
        (hexid(21), ts(3), "c3", False, "v1", "ch1"),
        (hexid(22), ts(3), "c3", False, "v1", "ch1"),
        (hexid(23), ts(3), "c2", True, "v1", "ch1"),  # retracted by its author
        (hexid(24), ts(3), "c9", None, "v1", "ch1"),  # retracted unknown: not counted
    ]
    spark.createDataFrame(deletions, schemas.DELETION_DOCS).write.parquet(f"{root}/deletion_docs.parquet")
    superchats = [
        # _id, ts, id, author, name, message, amount, currency, color, significance, header, video, channel
        (hexid(31), ts(1), "s1", "a1", "A", "thanks", 2.5, "JPY", "blue", 1, "4279592384", "v1", "ch1"),
        (hexid(32), ts(1), "s2", "a2", "B", None, 3.5, "JPY", "green", 3, "4278239141", "v1", "ch1"),
        (hexid(33), ts(1), "s3", "a2", "B", "", 5.0, "USD", "green", 3, "4278239141", "v1", "ch1"),
        (hexid(34), ts(1), "s4", "a3", "C", "\ufff9:wave:\ufffbok", 1.0, "$", "blue", 1, "4279592384", "v1", "ch1"),
        (hexid(35), ts(1), "s5", "a3", "C", "ab", 7.0, "XXX", None, 1, "1", "v2", "ch2"),
    ]
    spark.createDataFrame(superchats, schemas.SUPERCHAT_DOCS).write.parquet(f"{root}/superchat_docs.parquet")
    rates = [("JPY", 1.0), ("USD", 110.79504)]
    spark.createDataFrame(rates, schemas.RATES).write.parquet(f"{root}/rate_snapshot.parquet")
    return root


def test_chat_stats(spark, folder):
    got = {(r.channelId, r.period): tuple(r)[2:] for r in metrics.chat_stats_job(spark, folder).collect()}
    assert got == {
        # chats c1 (copy once), c2, c3; members: c2 ('1 month'), c3 (unexpected label counts);
        # bans: a1 twice -> 1; deletions: c3 twice -> 1 (retracted and unknown ones excluded)
        ("ch1", "2022-06"): (3, 2, 2, 2, 1, 1),
        # c5 non-member
        ("ch2", "2022-06"): (1, 0, 1, 0, 0, 0),
        # c6 inside the 2022-01 outage: unknown, not a member
        ("ch2", "2022-01"): (1, 0, 1, 0, 0, 0),
    }


def test_superchat_stats(spark, folder):
    got = {(r.channelId, r.period): tuple(r)[2:] for r in metrics.superchat_stats_job(spark, folder).collect()}
    assert got == {
        # yen: 2.5 -> 2 and 3.5 -> 4 (half to even), 5 USD -> 554, '$' has no rate -> null;
        # total 560 over 3 priced rows -> 186; texts 'thanks' (6) and the emoji span plus 'ok' (3)
        # -> 9 over 2 -> 4; currency tie JPY 2 vs others 1; colour blue 2, green 2 -> 'blue'
        ("ch1", "2022-06"): (4, 3, 560, 186, 9, 4, "JPY", "blue"),
        # unknown currency: no yen, totals 0; colour null when every colour is null
        ("ch2", "2022-06"): (1, 1, 0, 0, 2, 2, "XXX", None),
    }


def test_roster_rules(spark):
    from livetally.operators import conform, roster

    # Made-up channel directory for the test.
    records = spark.createDataFrame(
        [
            ("A", "a", "Alpha", "Aurora", None, 10, 1, None),
            ("B", "b", "Beta", "Aurora", "INACTIVE", 10, 1, None),
            ("C", "c", "Gamma", "Aurora", "Aurora Stars 1st", None, None, "p"),
            ("D", "d", "Delta", "Aurora", "English -Myth-", 10, 1, "p"),
            ("E", "e", "Eps", "Aurora", "Indonesia 1st", 10, 1, "p"),
            ("F", "f", "Phi", None, "English", 10, 1, "p"),
            ("G", "g", "Gee", "Aurora", "Gen 1", 10, 1, "p"),
            ("H", "h", "Iris Vale", "Aurora", "Project Hope", 10, 1, "p"),
            ("I", "i", "Eye", "", "Gen 2", 10, 1, "p"),
            ("J", "jay", "", "Aurora", "english", 10, 1, "p"),
        ],
        schemas.CHANNEL_RECORDS,
    )
    exclusions = spark.createDataFrame([("G", "graduated"), ("Z", "official")], schemas.ROSTER_EXCLUSIONS)
    channels = conform.conform_channels(records)
    got = {
        r.channelId: (r.englishName, r.group, r.subscriptionCount, r.sex, r.language)
        for r in roster.label_roster(roster.select_roster(channels, exclusions)).collect()
    }
    assert got == {
        "A": ("Alpha", "No Group", 10, "Female", "Japanese"),
        "C": ("Gamma", "Aurora Stars 1st", 0, "Male", "Japanese"),
        "D": ("Delta", "English -Myth-", 10, "Female", "English"),
        "E": ("Eps", "Indonesia 1st", 10, "Female", "Indonesian"),
        "H": ("Iris Vale", "Project Hope", 10, "Female", "English"),
        "J": ("jay", "english", 10, "Female", "Japanese"),
    }
    independents = {r.channelId for r in channels.where("affiliation = 'Independents'").collect()}
    assert independents == {"F", "I"}


def test_creator_rollup_order_and_nulls(spark):
    from livetally.operators import roster

    cols = roster.PANEL_COLUMNS
    # Made-up panel rows for the test: one creator with two channels, one
    # channel without statistics (null month), and a second creator.
    def row(channel, name, period, chats, unique, average_sc, subs, group):
        values = dict.fromkeys(cols)
        values.update(channelId=channel, name=channel.lower(), englishName=name, affiliation="Aurora",
                      group=group, subscriptionCount=subs, videoCount=1, photo=None, period=period,
                      chats=chats, uniqueChatters=unique, averageSC=average_sc, sex="Female",
                      language="Japanese", deletedChats=None if chats is None else 1,
                      superChats=None if chats is None else 2, totalSC=None if chats is None else 100,
                      bannedChatters=None if chats is None else 0, uniqueSuperChatters=None if chats is None else 1)
        return tuple(values[c] for c in cols)

    schema = ("channelId string, name string, englishName string, affiliation string, `group` string, "
              "subscriptionCount int, videoCount int, photo string, period string, chats bigint, "
              "memberChats bigint, uniqueChatters bigint, uniqueMembers bigint, bannedChatters bigint, "
              "deletedChats bigint, superChats bigint, uniqueSuperChatters bigint, totalSC bigint, "
              "averageSC bigint, totalMessageLength bigint, averageMessageLength bigint, "
              "mostFrequentCurrency string, mostFrequentColor string, sex string, language string")
    panel = spark.createDataFrame(
        [
            row("C2", "Twin", "2022-01", 30, 10, 7, None, "G2"),
            row("C1", "Twin", None, None, None, None, 50, None),
            row("C1", "Twin", "2022-02", 10, 4, 9, 40, "G1"),
            row("C1", "Twin", "2022-01", 20, 6, None, 40, "G1"),
            row("C3", "Solo", None, None, None, None, 5, "G3"),
        ],
        schema,
    )
    got = {r.englishName: r for r in roster.creator_rollup(panel).collect()}
    twin, solo = got["Twin"], got["Solo"]
    # Order: C1 2022-01, C1 2022-02, C1 null month, C2 2022-01.
    assert (twin.subscriptionCount, twin.group, twin.averageSC) == (40, "G1", 7)
    assert (twin.chats, twin.deletedChats, twin.superChats, twin.totalSC) == (60, 3, 6, 300)
    assert twin.uniqueChatters == pytest.approx(20 / 3) and twin.chatCountPerUser == pytest.approx(9.0)
    assert (solo.chats, solo.uniqueChatters, solo.chatCountPerUser, solo.averageSC) == (0, None, None, None)
    assert solo.subscriptionCount == 5

    top = {r.group: (r.englishName, r.uniqueChatters) for r in roster.top_creator_per_group(
        roster.creator_rollup(panel)).collect()}
    assert top["G3"] == ("Solo", None) and top["G1"][0] == "Twin"

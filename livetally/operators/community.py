"""Viewers across channels and over time: shared audiences, busy moments,
membership changes and the value of new viewers.

Each operator first reduces chats to small keys, combined map-side, so that
a channel, stream or viewer with a large share of all chats costs one row per
key and is spread over many tasks by the rest of the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from livetally.constants import NON_MEMBER, UNKNOWN_MEMBERSHIP
from livetally.functions.time import utc_date

SIMILAR_CHANNELS = 10
ACTIVE_CHANNELS = 256  # a viewer of more channels is dealt out to several tasks
PEAK_SECONDS = 300


def shared_audiences(chats: DataFrame, active_channels: int = ACTIVE_CHANNELS) -> tuple[DataFrame, DataFrame]:
    """Distinct chatters per channel (channelId, audience), and per pair of
    channels that share any (one, other, shared), with one < other.

    Pairs are counted from each viewer's sorted list of channels, which is never
    longer than the number of channels. The lists of very active viewers are cut
    into blocks of starting channels that go to different tasks.
    """
    visits = chats.select("authorChannelId", "channelId").distinct()
    audiences = visits.groupBy("channelId").agg(F.count(F.lit(1)).alias("audience"))
    lists = visits.groupBy("authorChannelId").agg(F.array_sort(F.collect_set("channelId")).alias("channels"))
    size = F.size("channels")
    usual = lists.where((size > 1) & (size <= active_channels)).select(F.lit(1).alias("start"), "channels")
    block = F.explode(F.sequence(F.lit(1), size, F.lit(active_channels))).alias("start")
    active = lists.where(size > active_channels).select("authorChannelId", block, "channels")
    starts = usual.unionByName(active.repartition("authorChannelId", "start").drop("authorChannelId"))
    ones = starts.select("start", "channels", F.posexplode(F.slice("channels", F.col("start"), F.lit(active_channels))).alias("at", "one"))
    later = F.slice("channels", F.col("start") + F.col("at") + 1, size)
    pairs = ones.select("one", F.explode(later).alias("other"))
    return audiences, pairs.groupBy("one", "other").agg(F.count(F.lit(1)).alias("shared"))


def similar_channels(chats: DataFrame, count: int = SIMILAR_CHANNELS) -> DataFrame:
    """For each channel the ``count`` channels whose chatters overlap most with
    its own: chatters in both audiences divided by chatters in either, ties to the
    smaller channel id. Channels without a common chatter are never listed.
    ``chats`` holds chats of any form, copies allowed."""
    audiences, pairs = shared_audiences(chats)
    size_of = lambda name: audiences.select(F.col("channelId").alias(name), F.col("audience").alias(f"{name}Audience"))
    sized = pairs.join(size_of("one"), "one").join(size_of("other"), "other")
    similarity = F.col("shared") / (F.col("oneAudience") + F.col("otherAudience") - F.col("shared"))
    both = sized.select("shared", similarity.alias("similarity"), F.explode(F.array(F.struct("one", "other"), F.struct(F.col("other").alias("one"), F.col("one").alias("other")))).alias("pair"))
    best = Window.partitionBy("channelId").orderBy(F.desc("similarity"), "similarChannelId")
    return (
        both.select(F.col("pair.one").alias("channelId"), F.col("pair.other").alias("similarChannelId"), "shared", "similarity")
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= count)
        .select("channelId", "rank", "similarChannelId", F.col("shared").alias("sharedChatters"), "similarity")
    )


def stream_highlights(chats: DataFrame, seconds: int = PEAK_SECONDS) -> DataFrame:
    """The busiest ``seconds`` of each live stream's chat.

    A span starts at a chat, includes its start and excludes its end; of spans
    with equally many chats the earliest wins. ``chats`` holds one row per chat.
    Returns per (channelId, videoId): chats, firstChat, lastChat, peakStart,
    peakChats and peakChatters (distinct authors in the peak).

    Chats of equal timestamps are counted together first. Time is cut into
    slices as long as a span, so a span reaches no further than into the slice
    after its own, and the slices of one long stream are counted in different tasks.
    """
    length = seconds * 1_000_000
    stream = ["channelId", "videoId"]
    sliced = chats.select(*stream, "authorChannelId", F.unix_micros("timestamp").alias("at")).withColumn("slice", F.floor(F.col("at") / length))
    moments = sliced.groupBy(*stream, "slice", "at").agg(F.count(F.lit(1)).alias("n"))
    seen = moments.select(*stream, "at", "n", F.col("slice").alias("own"), F.explode(F.array("slice", F.col("slice") - 1)).alias("slice"))
    ahead = Window.partitionBy(*stream, "slice").orderBy("at").rangeBetween(0, length - 1)
    spans = seen.withColumn("within", F.sum("n").over(ahead)).where(F.col("own") == F.col("slice"))
    peaks = spans.groupBy(*stream).agg(
        F.sum("n").alias("chats"),
        F.min("at").alias("first"),
        F.max("at").alias("last"),
        F.min(F.struct((-F.col("within")).alias("less"), F.col("at").alias("start"))).alias("peak"),
    )
    starts = peaks.select(*stream, F.col("peak.start").alias("start"))
    first_slice = F.floor(F.col("start") / length)
    reach = starts.withColumn("slice", F.explode(F.array(first_slice, first_slice + 1)))
    inside = sliced.join(reach, [*stream, "slice"]).where((F.col("at") >= F.col("start")) & (F.col("at") < F.col("start") + length))
    chatters = inside.select(*stream, "authorChannelId").distinct().groupBy(*stream).agg(F.count("authorChannelId").alias("peakChatters"))
    instant = F.timestamp_micros
    return peaks.join(chatters, stream).select(
        *stream,
        "chats",
        instant("first").alias("firstChat"),
        instant("last").alias("lastChat"),
        instant("peak.start").alias("peakStart"),
        (-F.col("peak.less")).alias("peakChats"),
        "peakChatters",
    )


def membership_changes(chats: DataFrame) -> DataFrame:
    """When each viewer joined, moved up in or left a channel's membership.

    ``chats`` holds conformed chats with ``_id``, one row per document. Chats with an
    unknown membership, as in outages, are passed over, so each label is compared
    with the last known one. A viewer's first chat in a channel is no change.

    Runs of equal labels within a day are cut down to their first chat before the days of a
    viewer are put in order, so a viewer who never stops chatting isn't sorted in one task.
    """
    viewer = ["channelId", "authorChannelId"]
    known = chats.where(F.coalesce(F.col("membership") != F.lit(UNKNOWN_MEMBERSHIP), F.lit(True))).select(
        "_id", *viewer, "timestamp", "membership", utc_date("timestamp").alias("day")
    )
    in_day = Window.partitionBy(*viewer, "day").orderBy("timestamp", "_id")
    over_days = Window.partitionBy(*viewer).orderBy("timestamp", "_id")
    differs = ~F.col("membership").eqNullSafe(F.col("previousMembership"))

    def run_starts(rows: DataFrame, order) -> DataFrame:
        before = rows.withColumn("previousMembership", F.lag("membership").over(order)).withColumn("place", F.row_number().over(order))
        return before.where((F.col("place") == 1) | differs)

    runs = run_starts(known, in_day).select("_id", *viewer, "timestamp", "membership")
    changed = run_starts(runs, over_days).where(F.col("place") > 1)
    kind = (
        F.when(F.col("previousMembership") == F.lit(NON_MEMBER), F.lit("joined"))
        .when(F.col("membership") == F.lit(NON_MEMBER), F.lit("left"))
        .otherwise(F.lit("moved"))
    )
    return changed.select("_id", *viewer, F.col("timestamp").alias("changedAt"), "previousMembership", "membership", kind.alias("change"))


def viewer_lifetime_value(chats: DataFrame, priced: DataFrame) -> DataFrame:
    """What the viewers who first appeared in a month pay in each later month.

    ``chats`` holds chats with ``period``, copies allowed; ``priced`` one row per paid
    message with ``period`` and ``amountJPY``. A viewer's cohort is the month of their first
    chat or paid message in the channel. Returns per channelId, cohort and age (months
    since the cohort) with paid messages: viewers of the cohort, paying or not, payers,
    superChats and totalSC in yen, 0 where no message has a rate.

    One grouping by viewer and month serves both, so no join is needed.
    """
    keys = ["channelId", "authorChannelId", "period"]
    present = chats.select(*keys, F.lit(0).alias("paid"), F.lit(None).cast("long").alias("yen"))
    paying = priced.select(*keys, F.lit(1).alias("paid"), F.col("amountJPY").cast("long").alias("yen"))
    months = present.unionByName(paying).groupBy(*keys).agg(F.sum("paid").alias("paid"), F.sum("yen").alias("yen"))
    cohorts = months.withColumn("cohort", F.min("period").over(Window.partitionBy("channelId", "authorChannelId")))
    values = cohorts.groupBy("channelId", "cohort", "period").agg(
        F.count_if(F.col("period") == F.col("cohort")).alias("newcomers"),
        F.count_if(F.col("paid") > 0).alias("payers"),
        F.sum("paid").alias("superChats"),
        F.coalesce(F.sum("yen"), F.lit(0).cast("long")).alias("totalSC"),
    )
    month = lambda name: F.substring(name, 1, 4).cast("int") * 12 + F.substring(name, 6, 2).cast("int")
    return (
        values.withColumn("viewers", F.max("newcomers").over(Window.partitionBy("channelId", "cohort")))
        .where(F.col("superChats") > 0)
        .select("channelId", "cohort", (month("period") - month("cohort")).alias("age"), "viewers", "payers", "superChats", "totalSC")
    )

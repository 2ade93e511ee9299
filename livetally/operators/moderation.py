"""Moderation joins and de-duplication of repeated moderation events.

Flags keep the chat table's row count: the moderation side is first reduced
to distinct keys (combined map-side, so a chat deleted by many moderators
costs one row per task), then left-joined. With adaptive execution the join
becomes a broadcast when the reduced side proves small at run time, and a
skewed key on the chat side is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livetally.constants import MEMBERSHIP_TENURE
from livetally.functions.privacy import member_flag


def flag_deleted(chats: DataFrame, deletions: DataFrame) -> DataFrame:
    """Each chat with ``deleted_by_mod``: true when a deletion that was not
    retracted targets it, dated or not."""
    deleted = (
        deletions.where(F.col("retracted") == F.lit(False))
        .select(F.col("id").alias("_deleted_id"))
        .distinct()
    )
    joined = chats.select("id").join(deleted, F.col("id") == F.col("_deleted_id"), "left")
    return joined.select("id", F.col("_deleted_id").isNotNull().alias("deleted_by_mod"))


def flag_banned(chats: DataFrame, bans: DataFrame) -> DataFrame:
    """Each chat with ``banned``: true when its author was banned in the same
    video, before or after the chat, dated or not."""
    pairs = bans.select(
        F.col("authorChannelId").alias("_banned_author"), F.col("videoId").alias("_banned_video")
    ).distinct()
    joined = chats.select("id", "authorChannelId", "videoId").join(
        pairs,
        (F.col("authorChannelId") == F.col("_banned_author")) & (F.col("videoId") == F.col("_banned_video")),
        "left",
    )
    return joined.select("id", F.col("_banned_author").isNotNull().alias("banned"))


def _first_by(df: DataFrame, keys: list[str], order: list[str], out: list[str]) -> DataFrame:
    """The first row of each key group in the given ascending order, nulls
    last. A minimum over a struct of the order columns is combined map-side,
    so a key repeated very often never gathers in one task."""
    fields = []
    for name in order:
        fields += [F.col(name).isNull().alias(f"_null_{name}"), F.col(name).alias(name)]
    rest = [c for c in out if c not in keys and c not in order]
    fields += [F.col(c) for c in rest]
    first = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return first.select(*[F.col(k) if k in keys else F.col(f"_first.{k}").alias(k) for k in out])


def first_ban_events(bans: DataFrame) -> DataFrame:
    """The first ban of each author in each video: earliest timestamp, nulls
    last, then host channel."""
    return _first_by(
        bans,
        ["authorChannelId", "videoId"],
        ["timestamp", "channelId"],
        ["timestamp", "authorChannelId", "videoId", "channelId"],
    )


def first_deletion_events(deletions: DataFrame) -> DataFrame:
    """The first deletion of each chat: earliest timestamp, nulls last, then
    retracted (false first), video and channel."""
    return _first_by(
        deletions,
        ["id"],
        ["timestamp", "retracted", "videoId", "channelId"],
        ["timestamp", "id", "retracted", "videoId", "channelId"],
    )


def flag_membership(chats: DataFrame) -> DataFrame:
    """Each chat with its nullable member flag."""
    return chats.select("id", "membership", member_flag("membership").alias("isMember"))


def membership_tenure(chats: DataFrame, tenure: dict = MEMBERSHIP_TENURE) -> DataFrame:
    """Each chat with its membership tenure range [tenureFrom, tenureTo) in
    months; unknown labels give nulls."""
    def bound(i: int):
        pairs = []
        for label, bounds in tenure.items():
            pairs += [F.lit(label), F.lit(bounds[i]).cast("int")]
        return F.try_element_at(F.create_map(*pairs), F.col("membership"))

    return chats.select("id", "membership", bound(0).alias("tenureFrom"), bound(1).alias("tenureTo"))


def moderation_response_time(chats: DataFrame, deletions: DataFrame) -> DataFrame:
    """Per channel and month of the chat: chats that a moderator deleted
    (a dated deletion that was not retracted), and the median and largest
    minutes from the chat to its first such deletion. The median is exact at
    every size, the mean of the two middle values for an even count: equal
    values are counted first, and a running count finds the middle ones, so no
    task keeps a channel's values in memory.

    ``chats`` holds conformed chats with ``period``, copies allowed. The
    deletions are reduced to one first time per chat id (combined map-side)
    before the join, and chat copies are removed after it, on the few
    deleted chats only.
    """
    first = (
        deletions.where(F.col("timestamp").isNotNull() & (F.col("retracted") == F.lit(False)))
        .groupBy("id")
        .agg(F.min("timestamp").alias("_deleted_at"))
    )
    deleted = chats.select("id", "timestamp", "channelId", "period").join(first, "id").distinct()
    minutes = (F.unix_micros("_deleted_at") - F.unix_micros("timestamp")) / F.lit(60_000_000.0)
    month = ["channelId", "period"]
    values = deleted.groupBy(*month, minutes.alias("minutes")).agg(F.count(F.lit(1)).alias("n"))
    totals = values.groupBy(*month).agg(F.sum("n").alias("deletedChats"), F.max("minutes").alias("maxMinutes"))
    upto = F.sum("n").over(Window.partitionBy(*month).orderBy("minutes").rowsBetween(Window.unboundedPreceding, 0))
    placed = values.withColumn("upto", upto).join(totals, month)

    def holds(place) -> Column:
        return ((place > F.col("upto") - F.col("n")) & (place <= F.col("upto"))).cast("int")

    middle = holds(F.floor((F.col("deletedChats") + 1) / 2)) + holds(F.floor(F.col("deletedChats") / 2) + 1)
    return placed.where(middle > 0).groupBy(*month, "deletedChats", "maxMinutes").agg(
        (F.sum(F.col("minutes") * middle) / 2).alias("medianMinutes")
    ).select(*month, "deletedChats", "medianMinutes", "maxMinutes")

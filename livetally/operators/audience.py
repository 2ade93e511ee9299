"""Audience loyalty: members of a channel in one month who stay members in
the next.

Members are first reduced to distinct (channel, month, author) keys, a
grouping combined map-side, so each member costs one row per task however
often they chat. The month-to-month match is then an equi-join of those keys
with themselves shifted by a month, partitioned by (channel, author, month):
a channel with many members spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.functions.privacy import is_member_chat


def next_period(period: str | Column) -> Column:
    """The calendar month after a 'YYYY-MM' month."""
    p = F.col(period) if isinstance(period, str) else period
    return F.date_format(F.add_months(F.to_date(F.concat(p, F.lit("-01"))), 1), "yyyy-MM")


def member_keys(chats: DataFrame) -> DataFrame:
    """Distinct (channelId, period, authorChannelId) of member chats. Copies
    of a document give the same key, so ``_id`` is not needed."""
    flagged = chats.where(is_member_chat("membership") & F.col("authorChannelId").isNotNull())
    return flagged.select("channelId", "period", "authorChannelId").distinct()


def member_retention(chats: DataFrame) -> DataFrame:
    """Per channel and month with members: ``members`` (distinct authors with a
    member chat) and ``retainedNextMonth`` (those of them with a member chat in
    the same channel in the following calendar month). ``chats`` holds
    conformed chats with ``period``."""
    members = member_keys(chats).withColumn("_next", next_period("period"))
    later = member_keys(chats).select(
        F.col("channelId").alias("_channel"),
        F.col("authorChannelId").alias("_author"),
        F.col("period").alias("_next_seen"),
    )
    joined = members.join(
        later,
        (F.col("channelId") == F.col("_channel"))
        & (F.col("authorChannelId") == F.col("_author"))
        & (F.col("_next") == F.col("_next_seen")),
        "left",
    )
    return joined.groupBy("channelId", "period").agg(
        F.count(F.lit(1)).alias("members"),
        F.count_if(F.col("_next_seen").isNotNull()).alias("retainedNextMonth"),
    )

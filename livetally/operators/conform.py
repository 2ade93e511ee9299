"""Document conforming: collector documents to the Raw edition's tables.

Overlapping exports repeat documents as exact copies with the same ``_id``, so
every conforming job keeps one row per ``_id``. Copies are equal in every
column, so a hash ``distinct`` removes them: Spark combines it map-side first,
so even a document copied many times costs one row per task before the
shuffle, and it needs no sort. Per-row filters run before that shuffle; they
give the same answer on every copy.

The ``*_rows`` forms conform each row but keep copies, with ``_id`` in front;
metric jobs project them to a few columns and remove copies there, which
shuffles far less than removing them from whole documents.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.constants import NON_MEMBER, OUTAGE_WINDOWS, UNKNOWN_MEMBERSHIP
from livetally.functions.text import replace_custom_emoji
from livetally.functions.time import in_outage

Windows = Iterable[tuple[datetime | None, datetime | None]]


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One row per document ``_id``; copies carry equal values."""
    return docs.distinct()


def masked_membership(
    membership: str | Column, timestamp: str | Column, outages: Windows = OUTAGE_WINDOWS,
    absent: str | None = NON_MEMBER,
) -> Column:
    """A null label becomes ``absent``; inside an outage every label
    becomes 'unknown'."""
    m = F.col(membership) if isinstance(membership, str) else membership
    ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
    return F.when(in_outage(ts, outages), F.lit(UNKNOWN_MEMBERSHIP)).otherwise(
        F.coalesce(m, F.lit(absent).cast("string"))
    )


def chat_rows(docs: DataFrame, outages: Windows = OUTAGE_WINDOWS, absent: str | None = NON_MEMBER) -> DataFrame:
    """Conforms each chat document, keeping copies and ``_id``: drops chats
    without a message (an empty one stays), cleans custom emoji and fills
    and masks membership, where null means ``absent``."""
    return docs.where(F.col("message").isNotNull()).select(
        F.col("_id"),
        F.col("timestamp"),
        F.col("id"),
        F.col("authorName"),
        F.col("authorChannelId"),
        replace_custom_emoji("message").alias("body"),
        masked_membership("membership", "timestamp", outages, absent).alias("membership"),
        F.col("isModerator"),
        F.col("isVerified"),
        F.col("isOwner"),
        F.col("originVideoId").alias("videoId"),
        F.col("originChannelId").alias("channelId"),
    )


def conform_chats(docs: DataFrame, outages: Windows = OUTAGE_WINDOWS) -> DataFrame:
    """Chat documents to the eleven Raw chat columns, one row per document."""
    return chat_rows(distinct_documents(docs), outages).drop("_id")


def mask_outage_windows(docs: DataFrame, outages: Windows = OUTAGE_WINDOWS) -> DataFrame:
    """Membership of every distinct chat document, filled and masked. Pass
    the documents projected to ``_id``, ``id``, ``timestamp`` and
    ``membership`` so that only those columns are shuffled."""
    return distinct_documents(docs).select(
        "id", "timestamp", masked_membership("membership", "timestamp", outages).alias("membership")
    )


def superchat_rows(docs: DataFrame) -> DataFrame:
    """Conforms each paid-message document, keeping copies and ``_id``. An
    empty or null message gives a null body; no row is dropped."""
    msg = F.col("message")
    return docs.select(
        F.col("_id"),
        F.col("timestamp"),
        F.col("id"),
        F.col("authorName"),
        F.col("authorChannelId"),
        F.when(msg.isNull() | (msg == F.lit("")), F.lit(None).cast("string"))
        .otherwise(replace_custom_emoji(msg))
        .alias("body"),
        F.col("purchaseAmount").cast("float").alias("amount"),
        F.col("currency"),
        F.col("color"),
        F.col("significance").cast("tinyint").alias("significance"),
        F.col("originVideoId").alias("videoId"),
        F.col("originChannelId").alias("channelId"),
    )


def conform_superchats(docs: DataFrame) -> DataFrame:
    """Paid-message documents to the eleven Raw superchat columns, one row
    per document."""
    return superchat_rows(distinct_documents(docs)).drop("_id")


def ban_events(docs: DataFrame) -> DataFrame:
    """Ban documents renamed to the ban columns, copies kept. Counting
    distinct authors needs no de-duplication, so metric jobs use this form."""
    return docs.select(
        "timestamp",
        F.col("channelId").alias("authorChannelId"),
        F.col("originVideoId").alias("videoId"),
        F.col("originChannelId").alias("channelId"),
    )


def conform_bans(docs: DataFrame) -> DataFrame:
    """Ban documents to the four ban columns, one row per document. The
    input's ``channelId`` is the banned author; the host is ``originChannelId``."""
    return ban_events(distinct_documents(docs))


def deletion_events(docs: DataFrame) -> DataFrame:
    """Deletion documents renamed to the deletion columns, copies kept."""
    return docs.select(
        "timestamp",
        F.col("targetId").alias("id"),
        "retracted",
        F.col("originVideoId").alias("videoId"),
        F.col("originChannelId").alias("channelId"),
    )


def conform_deletions(docs: DataFrame) -> DataFrame:
    """Deletion documents to the five deletion columns, one row per document."""
    return deletion_events(distinct_documents(docs))


def conform_channels(records: DataFrame) -> DataFrame:
    """Channel directory records to the channel table. An empty or null
    English name falls back to the name, an empty or null organisation to
    'Independents', null counts to 0; text is otherwise untouched."""
    return records.select(
        F.col("id").alias("channelId"),
        F.col("name"),
        F.coalesce(F.nullif(F.col("english_name"), F.lit("")), F.col("name")).alias("englishName"),
        F.coalesce(F.nullif(F.col("org"), F.lit("")), F.lit("Independents")).alias("affiliation"),
        F.col("group"),
        F.coalesce(F.col("subscriber_count"), F.lit(0)).cast("int").alias("subscriptionCount"),
        F.coalesce(F.col("video_count"), F.lit(0)).cast("int").alias("videoCount"),
        F.col("photo"),
    )

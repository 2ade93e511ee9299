"""Data-quality jobs: document validation, late-arrival audit and fast
approximate chat statistics."""

from __future__ import annotations

from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.constants import HISTORY_START
from livetally.functions.privacy import is_member_chat
from livetally.functions.time import insertion_time, utc_period

REQUIRED_CHAT_FIELDS = (
    "timestamp", "id", "authorChannelId", "isModerator", "isVerified", "isOwner",
    "originVideoId", "originChannelId",
)


def _missing_field() -> Column:
    return reduce(or_, (F.col(name).isNull() for name in REQUIRED_CHAT_FIELDS))


def _before(start: datetime) -> Column:
    return F.coalesce(F.col("timestamp") < F.lit(start), F.lit(False))


def chat_problems(docs: DataFrame, start: datetime = HISTORY_START) -> DataFrame:
    """One row per (document ``_id``, problem) with the number of rows that
    carry the ``_id``: 'repeated', 'no message', 'missing field' and
    'before history'. Per-row tests are reduced per ``_id`` in one grouping
    that Spark combines map-side."""
    per_doc = docs.groupBy("_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(F.col("message").isNull()).alias("no_message"),
        F.max(_missing_field()).alias("missing_field"),
        F.max(_before(start)).alias("before_history"),
    )
    problems = F.array_compact(
        F.array(
            F.when(F.col("copies") > 1, F.lit("repeated")),
            F.when(F.col("no_message"), F.lit("no message")),
            F.when(F.col("missing_field"), F.lit("missing field")),
            F.when(F.col("before_history"), F.lit("before history")),
        )
    )
    return per_doc.select("_id", F.explode(problems).alias("problem"), "copies")


def valid_chat_documents(docs: DataFrame, start: datetime = HISTORY_START) -> DataFrame:
    """Documents that ingest keeps whole: one copy of each document without a
    'no message', 'missing field' or 'before history' problem."""
    return docs.where(~(F.col("message").isNull() | _missing_field() | _before(start))).distinct()


def late_document_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per collection kind and event month: distinct dated documents and
    those inserted in a later UTC month than their event."""
    parts = []
    for kind, df in tables.items():
        dated = df.where(F.col("timestamp").isNotNull())
        parts.append(
            dated.select(
                F.lit(kind).alias("kind"),
                utc_period("timestamp").alias("period"),
                "_id",
                (utc_period(insertion_time("_id")) > utc_period("timestamp")).alias("late"),
            )
        )
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    per_doc = stacked.distinct()
    return per_doc.groupBy("kind", "period").agg(
        F.count(F.lit(1)).alias("documents"), F.count_if(F.col("late")).alias("late")
    )


def approx_chat_stats(chats: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per channel-month: exact chats and member chats, and distinct chatters
    and members estimated with HyperLogLog sketches of 2^``lg_config_k``
    buckets (relative standard error about 1.04 / sqrt(2^k), 0.8% at 14).
    Small sets are kept as exact lists of 26-bit hash coupons inside the
    sketch, so a handful of chatters is counted without bucket collisions.

    Chats are first reduced per (channel, month, author) in a code-generated
    hash aggregation, so the sketches, which aggregate as objects, see one
    row per author and month instead of one per chat. ``chats`` holds one
    row per chat with ``period``, or one per copy with ``_id``."""
    chats = chats.withColumn("_member", is_member_chat("membership"))
    cols = ["channelId", "period", "authorChannelId", "_member"]
    if "_id" in chats.columns:
        chats = chats.select("_id", *cols).distinct()
    per_author = chats.groupBy("channelId", "period", "authorChannelId").agg(
        F.count(F.lit(1)).alias("_chats"),
        F.count_if("_member").alias("_member_chats"),
    )
    member = F.col("_member_chats") > F.lit(0)
    sketched = per_author.groupBy("channelId", "period").agg(
        F.sum("_chats").alias("chats"),
        F.sum("_member_chats").alias("memberChats"),
        F.hll_sketch_agg("authorChannelId", lg_config_k).alias("_chatters"),
        F.hll_sketch_agg(F.when(member, F.col("authorChannelId")), lg_config_k).alias("_members"),
    )
    return sketched.select(
        "channelId",
        "period",
        F.col("chats").cast("long").alias("chats"),
        F.col("memberChats").cast("long").alias("memberChats"),
        F.hll_sketch_estimate("_chatters").alias("uniqueChatters"),
        F.hll_sketch_estimate("_members").alias("uniqueMembers"),
    )

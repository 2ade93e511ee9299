"""Monthly per-channel metrics: chat activity, moderation and revenue.

Distinct counts are computed in two grouping levels instead of with
``count(DISTINCT ..)`` over several columns: first per (channel, month, key),
then per (channel, month). Each level is combined map-side before its shuffle,
so a channel holding a large share of all chats is spread over many tasks by
its keys, and no ``Expand`` multiplies the input.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.constants import HISTORY_START
from livetally.functions.money import to_yen
from livetally.functions.privacy import is_member_chat
from livetally.functions.text import code_points
from livetally.functions.time import utc_period

KEYS = ["channelId", "period"]

CHAT_STATS_COLUMNS = [
    "channelId", "period", "chats", "memberChats", "uniqueChatters", "uniqueMembers",
    "bannedChatters", "deletedChats",
]

SUPERCHAT_STATS_COLUMNS = [
    "channelId", "period", "superChats", "uniqueSuperChatters", "totalSC", "averageSC",
    "totalMessageLength", "averageMessageLength", "mostFrequentCurrency", "mostFrequentColor",
]


def since_history(df: DataFrame, start: datetime = HISTORY_START) -> DataFrame:
    """Rows at or after the history start. Applied to documents before the
    copies are removed, the bare timestamp comparison reaches the Parquet
    scan as a pushed filter."""
    return df.where(F.col("timestamp") >= F.lit(start))


def with_period(df: DataFrame) -> DataFrame:
    """Adds the UTC month of ``timestamp`` as ``period``."""
    return df.withColumn("period", utc_period("timestamp"))


def dated(df: DataFrame) -> DataFrame:
    """Rows with a timestamp and a channel, with their UTC ``period``."""
    return (
        df.where(F.col("timestamp").isNotNull() & F.col("channelId").isNotNull())
        .withColumn("period", utc_period("timestamp"))
    )


def one_per_document(df: DataFrame, columns: list[str]) -> DataFrame:
    """Projects the columns; when rows still carry a document ``_id``, keeps
    one row per document. Copies are equal in every column, so a hash
    ``distinct`` over the few projected columns removes them; it is combined
    map-side and shuffles only those columns."""
    if "_id" in df.columns:
        return df.select("_id", *columns).distinct().drop("_id")
    return df.select(*columns)


def member_of(label: str) -> Column:
    """Whether a chat counts as a member chat, from the membership label or
    from the nullable ``isMember`` flag (null is not a member)."""
    if label == "isMember":
        return F.coalesce(F.col("isMember"), F.lit(False))
    return is_member_chat(label)


def author_month_counts(chats: DataFrame) -> DataFrame:
    """Per (channel, month, author): chats and member chats. ``chats`` holds
    one row per chat (or per document copy, with ``_id``) with a ``period``."""
    flagged = chats.withColumn("_member", is_member_chat("membership"))
    chats = one_per_document(flagged, ["channelId", "period", "authorChannelId", "_member"])
    return chats.groupBy("channelId", "period", "authorChannelId").agg(
        F.count(F.lit(1)).alias("chats"),
        F.count_if("_member").alias("memberChats"),
    )


def chat_activity(chats: DataFrame) -> DataFrame:
    """Chats and distinct chatters per channel-month."""
    return (
        author_month_counts(chats)
        .groupBy(*KEYS)
        .agg(F.sum("chats").alias("chats"), F.count("authorChannelId").alias("uniqueChatters"))
    )


def member_activity(chats: DataFrame) -> DataFrame:
    """Member chats and distinct members per channel-month with any chat; a
    label other than 'non-member' and 'unknown' counts as a member."""
    return (
        author_month_counts(chats)
        .groupBy(*KEYS)
        .agg(
            F.sum("memberChats").alias("memberChats"),
            F.count_if((F.col("memberChats") > 0) & F.col("authorChannelId").isNotNull()).alias(
                "uniqueMembers"
            ),
        )
    )


def banned_chatter_counts(bans: DataFrame) -> DataFrame:
    """Distinct banned authors per host channel and month of the ban; undated
    bans are left out."""
    return (
        dated(bans)
        .groupBy(*KEYS)
        .agg(F.count_distinct("authorChannelId").alias("bannedChatters"))
    )


def deleted_chat_counts(deletions: DataFrame) -> DataFrame:
    """Distinct chats deleted by moderators (not retracted) per channel and
    month of the deletion; undated deletions are left out."""
    return (
        dated(deletions.where(F.col("retracted") == F.lit(False)))
        .groupBy(*KEYS)
        .agg(F.count_distinct("id").alias("deletedChats"))
    )


def chat_stats(chats: DataFrame, bans: DataFrame, deletions: DataFrame) -> DataFrame:
    """The monthly chat and moderation table.

    ``chats`` holds one row per chat with a ``period`` (see ``with_period``),
    or one per document copy when it carries ``_id``, and either the
    membership label or the Standard edition's ``isMember`` flag;
    ``bans`` and ``deletions`` are ban and deletion events, copies allowed.
    Chats, bans and deletions are reduced in one grouping by
    (kind, channel, month, key) and one by (channel, month), so the three
    sources share two shuffles and need no join. Moderation counts of
    channel-months without chats are dropped.
    """
    label = "membership" if "membership" in chats.columns else "isMember"
    flagged = chats.withColumn("m", member_of(label).cast("int"))
    chats_once = one_per_document(flagged, ["channelId", "period", "authorChannelId", "m"])
    return chat_stats_of_keys(chat_key_rows(chats_once, bans, deletions))


def chat_key_rows(chats: DataFrame, bans: DataFrame, deletions: DataFrame) -> DataFrame:
    """The keyed rows behind the chat statistics: (kind, channelId, period,
    key, n, m) with kind 'c' for a chat (key the author, n = 1, m = 1 for a
    member chat), 'b' for a dated ban (key the banned author) and 'd' for a
    dated deletion that was not retracted (key the chat id). ``chats`` holds
    one row per chat with ``period`` and the member flag ``m``."""
    chat_keys = chats.select(
        F.lit("c").alias("kind"), "channelId", "period",
        F.col("authorChannelId").alias("key"), F.lit(1).alias("n"), F.col("m").cast("int").alias("m"),
    )
    ban_keys = dated(bans).select(
        F.lit("b").alias("kind"), "channelId", "period",
        F.col("authorChannelId").alias("key"), F.lit(0).alias("n"), F.lit(0).alias("m"),
    )
    deletion_keys = dated(deletions.where(F.col("retracted") == F.lit(False))).select(
        F.lit("d").alias("kind"), "channelId", "period",
        F.col("id").alias("key"), F.lit(0).alias("n"), F.lit(0).alias("m"),
    )
    return chat_keys.unionByName(ban_keys).unionByName(deletion_keys)


def chat_stats_of_keys(key_rows: DataFrame) -> DataFrame:
    """The monthly chat and moderation table from keyed rows (see
    ``chat_key_rows``); rows of one key may also be partial sums of ``n``
    and ``m``, as kept by the streaming job."""
    per_key = key_rows.groupBy("kind", "channelId", "period", "key").agg(
        F.sum("n").alias("n"), F.sum("m").alias("m")
    )
    kind = F.col("kind")
    is_chat = kind == F.lit("c")
    has_key = F.col("key").isNotNull()
    stats = per_key.groupBy(*KEYS).agg(
        F.sum(F.when(is_chat, F.col("n"))).alias("chats"),
        F.sum(F.when(is_chat, F.col("m"))).alias("memberChats"),
        F.count_if(is_chat & has_key).alias("uniqueChatters"),
        F.count_if(is_chat & has_key & (F.col("m") > 0)).alias("uniqueMembers"),
        F.count_if((kind == F.lit("b")) & has_key).alias("bannedChatters"),
        F.count_if((kind == F.lit("d")) & has_key).alias("deletedChats"),
    )
    return stats.where(F.col("chats") > 0).select(
        *KEYS,
        *[F.col(c).cast("long").alias(c) for c in CHAT_STATS_COLUMNS[2:]],
    )


SUPERCHAT_METRIC_INPUT = ["channelId", "period", "authorChannelId", "amount", "currency", "color", "body"]


def priced_superchats(superchats: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per paid message with yen and text length, copies removed
    first when rows carry ``_id``."""
    once = one_per_document(
        superchats.withColumn("body", code_points("body")), SUPERCHAT_METRIC_INPUT
    ).withColumnRenamed("body", "bodyLength")
    return with_yen(once, rates)


def with_yen(superchats: DataFrame, rates: DataFrame) -> DataFrame:
    """Adds ``rate`` and ``amountJPY`` by the exact currency code. A currency
    without a rate row gets null yen; a zero rate gives 0.

    The rate table holds one row per currency, so the planner broadcasts it
    by its checked size and falls back to a shuffle join beyond the limit.
    """
    r = rates.select(F.col("currency").alias("_rate_currency"), F.col("rate"))
    joined = superchats.join(r, superchats["currency"] == r["_rate_currency"], "left").drop("_rate_currency")
    return joined.withColumn("amountJPY", to_yen("amount", "rate"))


def superchat_totals(superchats: DataFrame, rates: DataFrame) -> DataFrame:
    """Per channel-month: paid messages, distinct payers, yen sum and mean,
    and text length sum and mean over messages with text, before any
    rounding. ``superchats`` holds one row per paid message with a
    ``period``."""
    priced = priced_superchats(superchats, rates)
    return priced.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("superChats"),
        F.count_distinct("authorChannelId").alias("uniqueSuperChatters"),
        F.sum("amountJPY").alias("totalSC"),
        F.avg("amountJPY").alias("averageSC"),
        F.sum("bodyLength").cast("long").alias("totalMessageLength"),
        F.avg("bodyLength").alias("averageMessageLength"),
    )


def most_frequent(superchats: DataFrame) -> DataFrame:
    """Most frequent non-null currency and colour per channel-month, ties to
    the smallest value. The mode buffer holds one count per distinct value,
    so it stays small and is combined map-side."""
    once = one_per_document(superchats, ["channelId", "period", "currency", "color"])
    return once.groupBy(*KEYS).agg(
        F.mode("currency", deterministic=True).alias("mostFrequentCurrency"),
        F.mode("color", deterministic=True).alias("mostFrequentColor"),
    )


def superchat_stats(superchats: DataFrame, rates: DataFrame) -> DataFrame:
    """The monthly revenue table: sums and counts with missing values as 0,
    means truncated toward zero, and the most frequent currency and colour.
    Truncated means are integer divisions of exact sums, so no floating
    rounding can move them."""
    return superchat_stats_of_priced(priced_superchats(superchats, rates))


def superchat_stats_of_priced(priced: DataFrame) -> DataFrame:
    """The monthly revenue table from one row per paid message with
    ``amountJPY`` and ``bodyLength``."""
    stats = priced.groupBy(*KEYS).agg(
        F.count(F.lit(1)).alias("superChats"),
        F.count_distinct("authorChannelId").alias("uniqueSuperChatters"),
        F.sum("amountJPY").alias("_yen"),
        F.count("amountJPY").alias("_priced"),
        F.sum("bodyLength").cast("long").alias("_length"),
        F.count("bodyLength").alias("_texts"),
        F.mode("currency", deterministic=True).alias("mostFrequentCurrency"),
        F.mode("color", deterministic=True).alias("mostFrequentColor"),
    )
    zero = F.lit(0).cast("long")
    return stats.select(
        *KEYS,
        "superChats",
        "uniqueSuperChatters",
        F.coalesce(F.col("_yen"), zero).alias("totalSC"),
        F.coalesce(F.expr("_yen div nullif(_priced, 0)"), zero).alias("averageSC"),
        F.coalesce(F.col("_length"), zero).alias("totalMessageLength"),
        F.coalesce(F.expr("_length div nullif(_texts, 0)"), zero).alias("averageMessageLength"),
        "mostFrequentCurrency",
        "mostFrequentColor",
    )


def join_period_stats(chat_table: DataFrame, superchat_table: DataFrame) -> DataFrame:
    """Chat statistics left-joined with superchat statistics; missing
    superchat counts become 0 and the two most frequent values stay null."""
    joined = chat_table.join(superchat_table, KEYS, "left")
    zero = F.lit(0).cast("long")
    counts = SUPERCHAT_STATS_COLUMNS[2:8]
    return joined.select(
        *CHAT_STATS_COLUMNS,
        *[F.coalesce(F.col(c), zero).alias(c) for c in counts],
        "mostFrequentCurrency",
        "mostFrequentColor",
    )


def document_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Per collection kind and month of the event (null when undated): the
    distinct documents and the stored rows, copies included."""
    parts = [
        df.select(F.lit(kind).alias("kind"), utc_period("timestamp").alias("period"), "_id")
        for kind, df in tables.items()
    ]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    per_doc = stacked.groupBy("kind", "period", "_id").agg(F.count(F.lit(1)).alias("copies"))
    return per_doc.groupBy("kind", "period").agg(
        F.count(F.lit(1)).alias("documents"), F.sum("copies").alias("rows")
    )

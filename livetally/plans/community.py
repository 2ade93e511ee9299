"""Jobs about viewers, streams and spam over a folder of document exports."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.operators import campaigns, community, conform, language, metrics, risk
from livetally.plans.metrics import history_chats, history_superchats
from livetally.session import configure, run_folder
from livetally.sources.documents import Sources
from livetally.sources.tables import read_snapshot, write_snapshot

# Chats from this instant on are scored; a model learns from those before it.
SCORED_FROM = datetime(2022, 7, 1, tzinfo=timezone.utc)


def _src(spark: SparkSession, source_dir: str) -> Sources:
    configure(spark)
    return Sources(spark, source_dir)


def _documents(rows: DataFrame, *columns: str) -> DataFrame:
    """A few columns of conformed rows with their ``_id``, one row per document."""
    return rows.select("_id", *columns).distinct()


def similar_channels_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each channel the ten channels whose chatters overlap most with its own."""
    return community.similar_channels(history_chats(_src(spark, source_dir)))


def stream_highlights_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The busiest five minutes of each live stream's chat."""
    chats = _documents(history_chats(_src(spark, source_dir)), "timestamp", "channelId", "videoId", "authorChannelId")
    return community.stream_highlights(chats)


def membership_changes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """When viewers joined, moved up in or left channel memberships, inferred from their chats."""
    chats = _documents(history_chats(_src(spark, source_dir)), "timestamp", "channelId", "authorChannelId", "membership")
    return community.membership_changes(chats)


def viewer_lifetime_value_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """What the viewers who first appeared in a month pay in each later month."""
    src = _src(spark, source_dir)
    priced = metrics.priced_superchats(history_superchats(src), src.rate_snapshot)
    return community.viewer_lifetime_value(history_chats(src), priced)


def audience_languages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chatters and chats per channel and month by the script the viewers write in."""
    chats = history_chats(_src(spark, source_dir)).withColumn("script", language.script_of("body"))
    return language.audience_languages(_documents(chats, "channelId", "period", "authorChannelId", "script"))


def channel_catchphrases_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty phrases that most set each channel's chat apart from all others."""
    return language.channel_catchphrases(history_chats(_src(spark, source_dir)))


def spam_campaigns_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of nearly equal long chat texts posted across several live streams."""
    chats = _documents(conform.chat_rows(_src(spark, source_dir).chat_docs), "body", "authorChannelId", "videoId", "timestamp")
    return campaigns.spam_campaigns(chats)


def moderation_risk_job(spark: SparkSession, source_dir: str, scored_from: datetime = SCORED_FROM) -> DataFrame:
    """How likely each newer chat is to be deleted or its author banned, learned from the chats before ``scored_from``.

    The marked chats are stored, as the learning reads them many times."""
    src = _src(spark, source_dir)
    chats = _documents(history_chats(src), "id", "timestamp", "period", "authorChannelId", "videoId", "body")
    marked = risk.moderated_chats(chats, conform.deletion_events(src.deletion_docs), conform.ban_events(src.ban_docs))
    marked = marked.select("_id", "timestamp", "period", "body", "moderated")
    path = run_folder(spark, "moderated-chats")
    write_snapshot(marked, path)
    marked = read_snapshot(spark, path, marked.schema)
    newer = F.col("timestamp") >= F.lit(scored_from)
    add_risk = risk.fit_risk(marked.where(~newer))
    return add_risk(marked.where(newer)).select("_id", "period", "moderated", "risk")

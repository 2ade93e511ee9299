"""Metric jobs over a folder of document exports.

Each job reads the collections it needs from ``source_dir``, runs the
operators and returns a DataFrame. Jobs that publish a table write it to
``out`` (a new run folder under the shared checkpoint folder when omitted)
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from livetally import schemas
from livetally.operators import conform, metrics
from livetally.operators.audience import member_retention
from livetally.operators.moderation import moderation_response_time
from livetally.operators.months import Month, month_span
from livetally.operators.money import revenue_by_currency
from livetally.operators.roster import restrict_to
from livetally.session import configure, run_folder
from livetally.sources.csv import read_csv_table, write_csv_table
from livetally.sources.documents import Sources


def chosen_months(first: str | None, last: str | None) -> list[Month] | None:
    """The months from ``first`` to ``last``; one alone names a single month, none all of them."""
    return month_span(first or last, last or first) if first or last else None


def history_chats(src: Sources) -> DataFrame:
    """Conformed chat rows from the history start on, with their month. The
    rows keep ``_id`` and copies; the metric operators remove copies after
    projecting the few columns they need."""
    return metrics.with_period(conform.chat_rows(metrics.since_history(src.chat_docs)))


def history_superchats(src: Sources) -> DataFrame:
    """Conformed paid-message rows from the history start on, with their
    month, keeping ``_id`` and copies."""
    return metrics.with_period(conform.superchat_rows(metrics.since_history(src.superchat_docs)))


def _only(df: DataFrame, channels: DataFrame | None) -> DataFrame:
    return df if channels is None else restrict_to(df, channels)


def compute_chat_stats(src: Sources, channels: DataFrame | None = None) -> DataFrame:
    """The chat statistics of a source folder, not yet written; with
    ``channels``, of those channels only, which are picked out of the facts
    before any shuffle. Distinct counts do not change with document copies,
    so moderation events are renamed without removing copies first."""
    return metrics.chat_stats(
        _only(history_chats(src), channels),
        _only(conform.ban_events(src.ban_docs), channels),
        _only(conform.deletion_events(src.deletion_docs), channels),
    )


def compute_superchat_stats(src: Sources, channels: DataFrame | None = None) -> DataFrame:
    """The superchat statistics of a source folder, not yet written."""
    return metrics.superchat_stats(_only(history_superchats(src), channels), src.rate_snapshot)


def publish_csv(spark: SparkSession, df: DataFrame, schema, name: str, out: str | None, mode: str) -> DataFrame:
    """Write a table as a CSV table with its declared columns and return it as read back."""
    out = out or run_folder(spark, name)
    write_csv_table(df.select(*schema.fieldNames()), out, mode)
    return read_csv_table(spark, out, schema)


def chat_stats_job(
    spark: SparkSession, source_dir: str, out: str | None = None, mode: str = "overwrite",
    first: str | None = None, last: str | None = None,
) -> DataFrame:
    """Monthly chat, member and moderation counts per channel, published as
    the Elements chat statistics CSV. ``first`` and ``last`` ('YYYY-MM') choose
    the months to read, for example to append the newest one."""
    configure(spark)
    stats = compute_chat_stats(Sources(spark, source_dir, chosen_months(first, last)))
    return publish_csv(spark, stats, schemas.CHAT_STATS, "chat_stats", out, mode)


def superchat_stats_job(
    spark: SparkSession, source_dir: str, out: str | None = None, mode: str = "overwrite",
    first: str | None = None, last: str | None = None,
) -> DataFrame:
    """Monthly revenue per channel, published as the Elements superchat
    statistics CSV. ``first`` and ``last`` choose the months to read."""
    configure(spark)
    stats = compute_superchat_stats(Sources(spark, source_dir, chosen_months(first, last)))
    return publish_csv(spark, stats, schemas.SUPERCHAT_STATS, "superchat_stats", out, mode)


def chat_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chats and distinct chatters per channel and month."""
    configure(spark)
    return metrics.chat_activity(history_chats(Sources(spark, source_dir)))


def member_activity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Member chats and distinct members per channel and month."""
    configure(spark)
    return metrics.member_activity(history_chats(Sources(spark, source_dir)))


def banned_chatter_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct banned chatters per channel and month of the ban."""
    configure(spark)
    return metrics.banned_chatter_counts(conform.ban_events(Sources(spark, source_dir).ban_docs))


def deleted_chat_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct chats deleted by moderators per channel and month of the deletion."""
    configure(spark)
    return metrics.deleted_chat_counts(conform.deletion_events(Sources(spark, source_dir).deletion_docs))


def superchat_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per channel and month: paid messages, payers, yen and text length sums and means."""
    configure(spark)
    src = Sources(spark, source_dir)
    return metrics.superchat_totals(history_superchats(src), src.rate_snapshot)


def most_frequent_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Most frequent currency and colour of paid messages per channel and month."""
    configure(spark)
    return metrics.most_frequent(history_superchats(Sources(spark, source_dir)))


def join_period_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly chat statistics joined with monthly superchat statistics."""
    configure(spark)
    src = Sources(spark, source_dir)
    return metrics.join_period_stats(compute_chat_stats(src), compute_superchat_stats(src))


def count_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audit counts of documents and stored rows per collection and month."""
    configure(spark)
    src = Sources(spark, source_dir)
    return metrics.document_counts(
        {
            "chats": src.chat_docs,
            "superchats": src.superchat_docs,
            "bans": src.ban_docs,
            "deletions": src.deletion_docs,
        }
    )


def assign_period_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deletion events with their UTC month, null when undated."""
    configure(spark)
    docs = Sources(spark, source_dir).deletion_docs.select("_id", "timestamp").distinct()
    return metrics.with_period(docs)


def member_retention_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members per channel and month and how many of them are members again
    the next month."""
    configure(spark)
    return member_retention(history_chats(Sources(spark, source_dir)))


def revenue_by_currency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid messages and yen revenue per channel, month and stated currency."""
    configure(spark)
    src = Sources(spark, source_dir)
    once = metrics.one_per_document(history_superchats(src), ["channelId", "period", "currency", "amount"])
    return revenue_by_currency(once, src.rate_snapshot)


def moderation_response_time_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How fast moderators delete chats, per channel and month of the chat."""
    configure(spark)
    src = Sources(spark, source_dir)
    return moderation_response_time(history_chats(src), conform.deletion_events(src.deletion_docs))

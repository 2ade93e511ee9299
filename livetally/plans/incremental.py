"""Incremental statistics jobs: a first load from the documents inserted
before a cutoff, then a merge of the documents inserted since. A table that
has a first load already is only merged into.

The statistics table is versioned (the first load, then one version per
merge, each numbered after the last committed one), so a merge never
overwrites the table it reads, and a stopped merge leaves the previous
version in place.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally import schemas
from livetally.operators import conform, incremental, metrics
from livetally.operators.months import month_span, within
from livetally.session import configure, run_folder
from livetally.sources.documents import Sources
from livetally.sources.tables import committed_versions, read_version, write_version

# Documents inserted from this instant on arrive after the first load.
ARRIVAL_CUTOFF = datetime(2022, 9, 1, tzinfo=timezone.utc)


def _in_months(touched: DataFrame) -> Column:
    """A filter on document timestamps for the months of the touched keys, so
    that one late document of an old month doesn't make the recomputation read
    all months since. Months are few, so they are listed in the driver."""
    wanted = F.lit(False)
    for row in touched.select("period").distinct().orderBy("period").collect():
        wanted = wanted | within("timestamp", month_span(row["period"], row["period"]))
    return wanted


def chat_stats_of(chat_docs: DataFrame, ban_docs: DataFrame, deletion_docs: DataFrame) -> DataFrame:
    """Chat statistics of document collections (copies allowed)."""
    chats = metrics.with_period(conform.chat_rows(metrics.since_history(chat_docs)))
    return metrics.chat_stats(chats, conform.ban_events(ban_docs), conform.deletion_events(deletion_docs))


def superchat_stats_of(superchat_docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Superchat statistics of a paid-message collection (copies allowed)."""
    superchats = metrics.with_period(conform.superchat_rows(metrics.since_history(superchat_docs)))
    return metrics.superchat_stats(superchats, rates)


def merge_arrivals(
    spark: SparkSession,
    table: str,
    schema,
    touched: DataFrame,
    recompute: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Recompute the touched keys, replace them in the latest version of the
    table and write the result as the next version."""
    touched = touched.distinct()
    stored = read_version(spark, table, schema)
    recomputed = recompute(touched)
    merged = recomputed if stored is None else incremental.merge(stored, recomputed, touched)
    write_version(merged.select(*schema.fieldNames()), table, next_version(spark, table))
    return read_version(spark, table, schema)


def next_version(spark: SparkSession, table: str) -> int:
    """The number the next version of a versioned table takes."""
    versions = committed_versions(spark, table)
    return versions[-1] + 1 if versions else 0


def incremental_chat_stats_job(
    spark: SparkSession, source_dir: str, out: str | None = None, cutoff: datetime = ARRIVAL_CUTOFF
) -> DataFrame:
    """Stores the chat statistics of the documents inserted before the
    cutoff, unless the table holds some, then merges those inserted since and
    returns the stored table."""
    configure(spark)
    src = Sources(spark, source_dir)
    table = out or run_folder(spark, "chat-stats")
    if not committed_versions(spark, table):
        before = incremental.inserted_before
        first = chat_stats_of(before(src.chat_docs, cutoff), before(src.ban_docs, cutoff),
                              before(src.deletion_docs, cutoff))
        write_version(first.select(*schemas.CHAT_STATS.fieldNames()), table, 0)
    return merge_chat_arrivals(spark, src, table, cutoff)


def merge_chat_arrivals(spark: SparkSession, src: Sources, table: str, cutoff: datetime) -> DataFrame:
    """Merge the chat, ban and deletion documents inserted since the cutoff
    into the stored chat statistics."""
    since = incremental.inserted_since
    touched = (
        incremental.touched_keys(since(src.chat_docs, cutoff))
        .unionByName(incremental.touched_keys(since(src.ban_docs, cutoff)))
        .unionByName(incremental.touched_keys(since(src.deletion_docs, cutoff)))
    )

    def recompute(keys: DataFrame) -> DataFrame:
        in_range = _in_months(keys)

        def pick(docs: DataFrame) -> DataFrame:
            return incremental.documents_of_keys(docs.where(in_range), keys)

        return chat_stats_of(pick(src.chat_docs), pick(src.ban_docs), pick(src.deletion_docs))

    return merge_arrivals(spark, table, schemas.CHAT_STATS, touched, recompute)


def incremental_superchat_stats_job(
    spark: SparkSession, source_dir: str, out: str | None = None, cutoff: datetime = ARRIVAL_CUTOFF
) -> DataFrame:
    """Stores the superchat statistics of the paid messages inserted before
    the cutoff, unless the table holds some, then merges those inserted since."""
    configure(spark)
    src = Sources(spark, source_dir)
    table = out or run_folder(spark, "superchat-stats")
    if not committed_versions(spark, table):
        first = superchat_stats_of(incremental.inserted_before(src.superchat_docs, cutoff), src.rate_snapshot)
        write_version(first.select(*schemas.SUPERCHAT_STATS.fieldNames()), table, 0)
    return merge_superchat_arrivals(spark, src, table, cutoff)


def merge_superchat_arrivals(spark: SparkSession, src: Sources, table: str, cutoff: datetime) -> DataFrame:
    """Merge the paid messages inserted since the cutoff into the stored superchat statistics."""
    touched = incremental.touched_keys(incremental.inserted_since(src.superchat_docs, cutoff))

    def recompute(keys: DataFrame) -> DataFrame:
        docs = incremental.documents_of_keys(src.superchat_docs.where(_in_months(keys)), keys)
        return superchat_stats_of(docs, src.rate_snapshot)

    return merge_arrivals(spark, table, schemas.SUPERCHAT_STATS, touched, recompute)

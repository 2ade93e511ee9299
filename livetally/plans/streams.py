"""Streaming statistics jobs: run the stream over everything a source folder
holds now, then return the statistics it maintains.

A long-running deployment calls the ``start_*`` functions of
``livetally.streaming.stats`` with ``available_now=False`` instead, and
readers take the latest statistics version with ``current_stats``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from livetally import schemas
from livetally.session import configure, run_folder
from livetally.sources.documents import Sources
from livetally.streaming import stats


def stream_chat_stats_job(
    spark: SparkSession, source_dir: str, out: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Chat statistics maintained from the chat, ban and deletion streams;
    rerunning with the same ``out`` resumes from its checkpoint."""
    configure(spark)
    out = out or run_folder(spark, "stream-chat-stats")
    stats.start_chat_stats(spark, source_dir, out, files_per_trigger).awaitTermination()
    return stats.current_stats(spark, out, schemas.CHAT_STATS)


def stream_superchat_stats_job(
    spark: SparkSession, source_dir: str, out: str | None = None, files_per_trigger: int | None = None
) -> DataFrame:
    """Superchat statistics maintained from the paid-message stream."""
    configure(spark)
    out = out or run_folder(spark, "stream-superchat-stats")
    rates = Sources(spark, source_dir).rate_snapshot
    stats.start_superchat_stats(spark, source_dir, out, rates, files_per_trigger).awaitTermination()
    return stats.current_stats(spark, out, schemas.SUPERCHAT_STATS)

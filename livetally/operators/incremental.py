"""Keeping a monthly statistics table current as documents arrive.

New documents touch a few (channel, month) keys; only those keys are
recomputed, from all documents of those keys, and replace their stored
rows. The touched keys are at most channels x months, so the semi-join that
picks their facts broadcasts them when the planner finds them small; the
facts are read with the month range of the touched keys as a pushed filter.
The merge is idempotent: recomputing the same keys again gives the same
rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.functions.time import first_id, utc_period

KEYS = ["channelId", "period"]


def inserted_before(docs: DataFrame, cutoff: datetime) -> DataFrame:
    """Documents whose id says they were inserted before the cutoff."""
    return docs.where(F.col("_id") < F.lit(first_id(cutoff)))


def inserted_since(docs: DataFrame, cutoff: datetime) -> DataFrame:
    """Documents whose id says they were inserted at or after the cutoff."""
    return docs.where(F.col("_id") >= F.lit(first_id(cutoff)))


def touched_keys(docs: DataFrame, channel: str = "originChannelId") -> DataFrame:
    """Distinct (channelId, period) of dated documents."""
    return (
        docs.where(F.col("timestamp").isNotNull())
        .select(F.col(channel).alias("channelId"), utc_period("timestamp").alias("period"))
        .distinct()
    )


def of_keys(facts: DataFrame, keys: DataFrame) -> DataFrame:
    """Facts (with ``channelId`` and ``period``) of the given keys only."""
    return facts.join(keys, KEYS, "left_semi")


def documents_of_keys(docs: DataFrame, keys: DataFrame, channel: str = "originChannelId") -> DataFrame:
    """Documents whose host channel and event month are one of the keys,
    picked before any conforming or aggregation."""
    k = keys.select(F.col("channelId").alias("_key_channel"), F.col("period").alias("_key_period"))
    cond = (F.col(channel) == F.col("_key_channel")) & (utc_period("timestamp") == F.col("_key_period"))
    return docs.join(k, cond, "left_semi")


def merge(stored: DataFrame, recomputed: DataFrame, touched: DataFrame) -> DataFrame:
    """The stored rows of untouched keys, plus the recomputed rows. A touched
    key that no longer has a row (say, only moderation without chats) drops
    out, as it would from a full computation."""
    return stored.join(touched, KEYS, "left_anti").unionByName(recomputed.select(*stored.columns))

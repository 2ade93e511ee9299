"""Rows of viewers who asked for their data to be erased."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The column of each document collection that names the viewer a row is about.
VIEWER_COLUMNS = {"chat_docs": "authorChannelId", "superchat_docs": "authorChannelId", "ban_docs": "channelId"}


def without(rows: DataFrame, column: str, erased: DataFrame) -> DataFrame:
    """The rows whose ``column`` is none of the values of ``erased``, a table of one column."""
    return rows.join(erased.toDF("_erased"), F.col(column) == F.col("_erased"), "left_anti")


def about(rows: DataFrame, column: str, erased: DataFrame) -> DataFrame:
    """The rows whose ``column`` is one of the values of ``erased``, a table of one column."""
    return rows.join(erased.toDF("_erased"), F.col(column) == F.col("_erased"), "left_semi")


def written_ids(chat_docs: DataFrame, superchat_docs: DataFrame, viewers: DataFrame) -> DataFrame:
    """Ids of all messages that the viewers wrote, also of those without text."""
    ids = lambda docs: about(docs.select("id", "authorChannelId"), "authorChannelId", viewers).select("id")
    return ids(chat_docs).unionByName(ids(superchat_docs)).distinct()

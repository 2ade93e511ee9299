"""The pseudonymous Standard edition: allow-listed columns only, authors
replaced by salted SHA-1 pseudonyms, message text reduced to its length.

Two options make the edition coarser than the published form: ``coarsen``
truncates every timestamp to a unit ('minute', 'hour', 'day', ...), and a
``deletion_salt`` hashes the deleted chat ids of the deletion table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.functions.privacy import member_flag, pseudonym
from livetally.functions.text import code_points


def _kept(df: DataFrame) -> list:
    """Bookkeeping columns that pass through: ``period`` for writing by
    month and ``_id`` for removing document copies later."""
    return [F.col(c) for c in ("period", "_id") if c in df.columns]


def _timestamp(coarsen: str | None):
    ts = F.col("timestamp")
    return (F.date_trunc(coarsen, ts) if coarsen else ts).alias("timestamp")


def publish_chats(chats: DataFrame, salt: str, coarsen: str | None = None) -> DataFrame:
    """Standard chats. Keeps ``period`` and ``_id`` when the input has them."""
    cols = [
        _timestamp(coarsen),
        pseudonym("authorChannelId", salt).alias("authorChannelId"),
        F.col("videoId"),
        F.col("channelId"),
        member_flag("membership").alias("isMember"),
        F.coalesce(code_points("body"), F.lit(0)).cast("int").alias("bodyLength"),
    ]
    return chats.select(cols + _kept(chats))


def publish_superchats(superchats: DataFrame, salt: str, coarsen: str | None = None) -> DataFrame:
    """Standard superchats; a message without text has length 0."""
    cols = [
        _timestamp(coarsen),
        F.col("amount"),
        F.col("currency"),
        F.col("significance"),
        pseudonym("authorChannelId", salt).alias("authorChannelId"),
        F.col("videoId"),
        F.col("channelId"),
        F.coalesce(code_points("body"), F.lit(0)).cast("long").alias("bodylength"),
    ]
    return superchats.select(cols + _kept(superchats))


def publish_bans(bans: DataFrame, salt: str, coarsen: str | None = None) -> DataFrame:
    """Standard bans: the banned author hashed with the chats' salt, so the
    two still join."""
    return bans.select(
        _timestamp(coarsen), pseudonym("authorChannelId", salt).alias("authorChannelId"), "videoId", "channelId"
    )


def publish_deletions(
    deletions: DataFrame, deletion_salt: str | None = None, coarsen: str | None = None
) -> DataFrame:
    """Standard deletions: the five deletion columns; the chat id is kept as
    is unless a ``deletion_salt`` is given."""
    chat_id = pseudonym("id", deletion_salt) if deletion_salt else F.col("id")
    return deletions.select(_timestamp(coarsen), chat_id.alias("id"), "retracted", "videoId", "channelId")


def pseudonymize_authors(author_ids: DataFrame, salt: str) -> DataFrame:
    """Each distinct author id (column ``authorChannelId``) with its
    pseudonym."""
    ids = author_ids.select("authorChannelId").where(F.col("authorChannelId").isNotNull()).distinct()
    return ids.select("authorChannelId", pseudonym("authorChannelId", salt).alias("hashed"))

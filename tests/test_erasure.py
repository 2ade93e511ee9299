"""Erased viewers leave every edition and the metrics, and stay out."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from livetally.operators.documents_sql import SALT
from livetally.operators.erasure import written_ids
from livetally.plans import editions, erasure
from livetally.plans.metrics import compute_chat_stats
from livetally.sources.documents import Sources


def some_viewers(src: Sources):
    """Every seventh viewer and one banned one stand in for requests."""
    chatters = src.chat_docs.select("authorChannelId").distinct().where(F.crc32("authorChannelId") % 7 == 0)
    return chatters.unionByName(src.ban_docs.select(F.col("channelId").alias("authorChannelId")).orderBy("authorChannelId").limit(1)).distinct()


def test_only_ids_of_deleted_messages_are_stored(spark, sf0001, tmp_path, monkeypatch):
    root, src = str(tmp_path / "editions"), Sources(spark, sf0001)
    editions.build_editions_job(spark, sf0001, out=root, salt=SALT)
    viewers = some_viewers(src)
    monkeypatch.setattr(erasure, "delete_folder", lambda spark, path: None)
    erasure.erase_viewers(spark, src, root, viewers, SALT)
    stored = {row.id for row in spark.read.parquet(f"{root}/erasures/0/drafts/ids").collect()}
    deleted = {row.targetId for row in src.deletion_docs.collect()}
    assert stored == {row.id for row in written_ids(src.chat_docs, src.superchat_docs, viewers).collect()} & deleted

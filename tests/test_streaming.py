"""Streaming statistics: the final table equals the full computation, also
when documents arrive in many batches, copies arrive in different batches
and the stream is stopped and restarted from its checkpoint."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from livetally.operators import metrics_sql as sql
from livetally.plans import streams as jobs

from oracle import assert_same

COLLECTIONS = ("chat_docs", "superchat_docs", "ban_docs", "deletion_docs")


def arrivals(source: str, parts: int) -> tuple[str, list[tuple[str, str, object]]]:
    """A source folder whose document collections are folders, and the
    slices of each collection in stored (insertion) order, to be added one
    file at a time."""
    root = tempfile.mkdtemp(prefix="arrivals-")
    for name in ("rate_snapshot", "channel_records", "roster_exclusions", "message_runs"):
        shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(root, f"{name}.parquet"))
    slices = []
    for name in COLLECTIONS:
        os.makedirs(os.path.join(root, f"{name}.parquet"))
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        step = -(-table.num_rows // parts)
        for i in range(parts):
            slices.append((name, f"part-{i:03d}.parquet", table.slice(i * step, step)))
    return root, slices


def add(root: str, slices) -> None:
    for name, file, table in slices:
        pq.write_table(table, os.path.join(root, f"{name}.parquet", file))


def test_chat_stats_single_batch(spark, sf001):
    assert_same(jobs.stream_chat_stats_job(spark, sf001), sf001, sql.CHAT_STATS_SQL)


def test_superchat_stats_single_batch(spark, sf001):
    assert_same(jobs.stream_superchat_stats_job(spark, sf001), sf001, sql.SUPERCHAT_STATS_SQL)


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_many_batches_with_restart(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    root, slices = arrivals(source, 4)
    out_chats, out_superchats = tempfile.mkdtemp(prefix="stream-"), tempfile.mkdtemp(prefix="stream-")
    half = [s for s in slices if s[1] < "part-002"]
    add(root, half)
    jobs.stream_chat_stats_job(spark, root, out=out_chats, files_per_trigger=1)
    jobs.stream_superchat_stats_job(spark, root, out=out_superchats, files_per_trigger=1)
    add(root, [s for s in slices if s not in half])
    chats = jobs.stream_chat_stats_job(spark, root, out=out_chats, files_per_trigger=1)
    superchats = jobs.stream_superchat_stats_job(spark, root, out=out_superchats, files_per_trigger=1)
    assert len(os.listdir(os.path.join(out_chats, "stats"))) >= 4
    assert_same(chats, source, sql.CHAT_STATS_SQL)
    assert_same(superchats, source, sql.SUPERCHAT_STATS_SQL)

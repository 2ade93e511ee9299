"""Erasing viewers from every edition and from the published metrics.

The Raw edition keeps a list of the erased viewers, which every later ingest into
it leaves out. The rows that remain are first stored beside each table and then take its
place, so an erasure that stopped halfway is finished by the next one and loses
nothing. Only the months that hold rows of the viewers are written again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally import schemas
from livetally.functions.privacy import pseudonym
from livetally.functions.time import utc_period
from livetally.operators import erasure
from livetally.operators.editions import stack
from livetally.plans import editions
from livetally.sources.csv import month_folders, read_csv_table, write_csv_months, write_csv_table
from livetally.sources.documents import Sources
from livetally.sources.tables import (
    committed_versions,
    delete_folder,
    erased_viewers,
    erasure_list,
    is_written,
    read_months,
    read_snapshot,
    stored_months,
    write_months,
    write_snapshot,
    write_version,
)

METRICS = {"chat_stats": schemas.CHAT_STATS, "superchat_stats": schemas.SUPERCHAT_STATS}


class _Drafts:
    """Tables stored while an erasure runs; those of a stopped run are used again."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root, self.made = spark, root, []

    def once(self, name: str, rows: Callable[[], DataFrame]) -> DataFrame:
        path = f"{self.root}/{name}"
        if not is_written(self.spark, path):
            write_snapshot(rows(), path)
            self.made.append(path)
        return self.spark.read.parquet(path)

    def delete(self) -> None:
        for path in self.made:
            delete_folder(self.spark, path)


def erase_viewers(spark: SparkSession, src: Sources, root: str, viewers: DataFrame, salt: str) -> dict[str, str]:
    """Erase viewers (authorChannelId) from the editions and metric tables below ``root``.

    Removes the chats and superchats that they wrote, the bans of them and the deletions of
    their messages from Raw, Complete and Standard, where ``salt`` gives their pseudonyms, and
    computes the metrics of the touched months anew from the Complete edition. Viewers who are
    erased already change nothing. Returns the folders of the metric tables.
    """
    register = erasure_list(f"{root}/raw")
    versions = committed_versions(spark, register)
    if versions and not is_written(spark, f"{root}/erasures/{versions[-1]}/done"):
        _finish(spark, src, root, versions[-1], salt)
    asked, known = viewers.select("authorChannelId").where(F.col("authorChannelId").isNotNull()).distinct(), erased_viewers(spark, f"{root}/raw")
    new = asked if known is None else erasure.without(asked, "authorChannelId", known)
    if not new.isEmpty():
        version = versions[-1] + 1 if versions else 0
        write_version(new if known is None else known.unionByName(new), register, version)
        _finish(spark, src, root, version, salt)
    return {name: f"{root}/elements/{name}" for name in METRICS}


def _finish(spark: SparkSession, src: Sources, root: str, version: int, salt: str) -> None:
    """Remove the viewers of one version of the list from all tables."""
    work = f"{root}/erasures/{version}"
    drafts = _Drafts(spark, f"{work}/drafts")
    viewers = erased_viewers(spark, f"{root}/raw")
    ids = drafts.once("ids", lambda: erasure.about(erasure.written_ids(src.chat_docs, src.superchat_docs, viewers), "id", _deleted_ids(spark, root)))
    touched = drafts.once("months", lambda: _touched_months(spark, f"{root}/raw", viewers, ids))
    months = sorted(row["period"] for row in touched.collect())

    pseudonyms = viewers.select(pseudonym("authorChannelId", salt))
    facts, snapshots = editions.FACT_SCHEMAS, editions.SNAPSHOT_SCHEMAS
    standard = (editions.STANDARD_FACT_SCHEMAS, editions.STANDARD_SNAPSHOT_SCHEMAS)
    for edition, authors, (facts_of, snapshots_of) in (
        ("raw", viewers, (facts, snapshots)), ("complete", viewers, (facts, snapshots)), ("standard", pseudonyms, standard),
    ):
        for table, schema in facts_of.items():
            path = f"{root}/{edition}/{table}"
            stored = [month for month in months if month in stored_months(spark, path)]
            if stored:
                rows = lambda: read_months(spark, path, schema).where(F.col("period").isin(stored))
                write_months(drafts.once(f"{edition}-{table}", lambda: erasure.without(rows(), "authorChannelId", authors)), path, stored)
        for table, column, erased in (("ban_events", "authorChannelId", authors), ("deletion_events", "id", ids)):
            path = f"{root}/{edition}/{table}"
            rows = lambda: read_snapshot(spark, path, snapshots_of[table])
            write_snapshot(drafts.once(f"{edition}-{table}", lambda: erasure.without(rows(), column, erased)), path)

    for name, stats in editions.metrics_of_months(spark, f"{root}/complete", months, src.rate_snapshot).items():
        path, schema = f"{root}/elements/{name}", METRICS[name]
        if month_folders(spark, path):
            write_csv_months(stats, path, months)
        else:
            others = lambda: read_csv_table(spark, path, schema).where(~F.col("period").isin(months))
            write_csv_table(drafts.once(name, lambda: others().unionByName(stats)), path)
    touched.write.mode("overwrite").parquet(f"{work}/done")
    drafts.delete()


def _deleted_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids of all messages that some edition has a deletion of."""
    tables = [f"{root}/{edition}/deletion_events" for edition in ("raw", "complete", "standard")]
    return stack([read_snapshot(spark, path, schemas.DELETIONS).select("id") for path in tables]).distinct()


def _touched_months(spark: SparkSession, raw: str, viewers: DataFrame, ids: DataFrame) -> DataFrame:
    """The months of all rows to be removed (period)."""
    parts = [
        erasure.about(read_months(spark, f"{raw}/{table}", schema, columns=["period", "authorChannelId"]), "authorChannelId", viewers).select(F.col("period").cast("string"))
        for table, schema in editions.FACT_SCHEMAS.items()
    ]
    for table, column, erased in (("ban_events", "authorChannelId", viewers), ("deletion_events", "id", ids)):
        events = read_snapshot(spark, f"{raw}/{table}", editions.SNAPSHOT_SCHEMAS[table])
        parts.append(erasure.about(events, column, erased).where(F.col("timestamp").isNotNull()).select(utc_period("timestamp").alias("period")))
    return stack(parts).distinct()

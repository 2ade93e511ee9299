"""Edition tables: Raw monthly facts and moderation snapshots, the Complete
copy and the pseudonymous Standard edition.

Monthly fact tables are written partitioned by ``period``. Documents without copies
go from the scan to the files; to tell them, only short keys of the ids are shuffled.
Documents with copies are shuffled once, by time and document: this brings the copies
together, which a ``distinct`` then removes in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.constants import NON_MEMBER
from livetally.operators import conform, privacy
from livetally.operators.metrics import since_history, with_period
from livetally.operators.months import Month, within
from livetally.session import cut_lineage

FEW_COPIED = 2_000_000  # keys of 8 bytes each, which every executor can hold


def by_time(rows: DataFrame) -> DataFrame:
    """Rows with ``timestamp`` and ``_id`` dealt out in the order of time, the copies of a document together."""
    return rows.repartitionByRange("timestamp", "_id")


def one_row_per_document(rows: DataFrame) -> DataFrame:
    """One row per document of conformed rows that keep ``_id``, without
    ``_id``."""
    return rows.distinct().drop("_id")


def chats_of_months(docs: DataFrame, months: list[Month], absent: str | None = NON_MEMBER) -> DataFrame:
    """Raw chats of the selected months with their ``period``. The month range
    is tested on the documents, so it reaches the scan. A null membership means ``absent``."""
    return one_row_per_document(with_period(conform.chat_rows(by_time(docs.where(within("timestamp", months))), absent=absent)))


def superchats_of_months(docs: DataFrame, months: list[Month]) -> DataFrame:
    """Raw superchats of the selected months with their ``period``."""
    return one_row_per_document(with_period(conform.superchat_rows(by_time(docs.where(within("timestamp", months))))))


def copied_keys(docs: DataFrame) -> DataFrame:
    """The hashed ids (``_key``) that more than one row has. Different ids that share
    a hash are among them, which costs a comparison and no row."""
    counted = docs.groupBy(F.xxhash64("_id").alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    return counted.where(F.col("_rows") > 1).select("_key")


def by_copies(docs: DataFrame, few: int = FEW_COPIED) -> tuple[DataFrame | None, DataFrame]:
    """The documents without copies and those with copies. Where more than ``few``
    documents have copies, they aren't told apart: None, and all documents."""
    copied = cut_lineage(copied_keys(docs))
    if copied.count() > few:
        return None, docs
    keyed = docs.withColumn("_key", F.xxhash64("_id"))
    single, several = (keyed.join(F.broadcast(copied), "_key", how).drop("_key") for how in ("left_anti", "left_semi"))
    return single, several


def raw_chats(docs: DataFrame, months: list[Month], absent: str | None = NON_MEMBER, few: int = FEW_COPIED) -> DataFrame:
    """The rows of ``chats_of_months``, for which only documents with copies are shuffled."""
    single, several = by_copies(docs.where(within("timestamp", months)), few)
    rows = chats_of_months(several, months, absent)
    return rows if single is None else with_period(conform.chat_rows(single, absent=absent)).drop("_id").unionByName(rows)


def raw_superchats(docs: DataFrame, months: list[Month], few: int = FEW_COPIED) -> DataFrame:
    """The rows of ``superchats_of_months``, for which only documents with copies are shuffled."""
    single, several = by_copies(docs.where(within("timestamp", months)), few)
    rows = superchats_of_months(several, months)
    return rows if single is None else with_period(conform.superchat_rows(single)).drop("_id").unionByName(rows)


def _published_once(rows: DataFrame) -> DataFrame:
    """One row per document. Rows that still have copies carry ``_id``; these go
    after publishing, so that lengths are shuffled and no message text."""
    return one_row_per_document(by_time(rows)) if "_id" in rows.columns else rows


def standard_chats(chats: DataFrame, salt: str) -> DataFrame:
    """Standard chats from Raw chats (with or without ``period``): rows from
    the history start on."""
    return _published_once(privacy.publish_chats(since_history(chats), salt))


def standard_superchats(superchats: DataFrame, salt: str) -> DataFrame:
    """Standard superchats from Raw superchats: rows from the history start on."""
    return _published_once(privacy.publish_superchats(since_history(superchats), salt))


def row_count(df: DataFrame, **labels: str | None) -> DataFrame:
    """One row: the labels as string columns, then ``rows``. An empty table
    gives 0."""
    counted = df.agg(F.count(F.lit(1)).alias("rows"))
    return counted.select(*[F.lit(v).cast("string").alias(k) for k, v in labels.items()], "rows")


def stack(frames: list[DataFrame]) -> DataFrame:
    """Frames with the same columns stacked by name."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def union_periods(tables: list[DataFrame]) -> DataFrame:
    """Monthly tables stacked into one by column name, keeping every row; a
    column missing from some table is null in its rows."""
    out = tables[0]
    for table in tables[1:]:
        out = out.unionByName(table, allowMissingColumns=True)
    return out

"""Document collections and dimension tables stored as Parquet, one folder or
file per collection, read with their declared schemas."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from livetally import schemas
from livetally.functions.time import first_id
from livetally.operators.erasure import VIEWER_COLUMNS, without, written_ids
from livetally.operators.months import Month, within
from livetally.session import table_path

COLLECTIONS: dict[str, StructType] = {
    "chat_docs": schemas.CHAT_DOCS,
    "superchat_docs": schemas.SUPERCHAT_DOCS,
    "ban_docs": schemas.BAN_DOCS,
    "deletion_docs": schemas.DELETION_DOCS,
    "message_runs": schemas.MESSAGE_RUNS,
    "channel_records": schemas.CHANNEL_RECORDS,
    "rate_snapshot": schemas.RATES,
    "roster_exclusions": schemas.ROSTER_EXCLUSIONS,
}


def read_collection(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One collection of a source folder, with its declared schema."""
    return spark.read.schema(COLLECTIONS[name]).parquet(table_path(root, name))


DATED = ("chat_docs", "superchat_docs", "ban_docs", "deletion_docs")


class Sources:
    """The collections of one source folder. With ``months``, the dated ones
    hold these months only, and with ``inserted_before`` the documents that were
    there at that instant; both ranges reach the scan as pushed filters. With
    ``erased`` viewers (authorChannelId), their messages and bans and the deletions
    of their messages are left out."""

    def __init__(self, spark: SparkSession, root: str, months: list[Month] | None = None,
                 inserted_before: datetime | None = None, erased: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.months = months
        self.inserted_before = inserted_before
        self.erased = erased

    def without_viewers(self, erased: DataFrame | None) -> Sources:
        """The same collections without the rows of these viewers."""
        return Sources(self.spark, self.root, self.months, self.inserted_before, erased)

    def __getattr__(self, name: str) -> DataFrame:
        if name in COLLECTIONS:
            rows = read_collection(self.spark, self.root, name)
            if name in DATED and self.months is not None:
                rows = rows.where(within("timestamp", self.months))
            if name in DATED and self.inserted_before is not None:
                rows = rows.where(F.col("_id") < F.lit(first_id(self.inserted_before)))
            if name in DATED and self.erased is not None:
                if name in VIEWER_COLUMNS:
                    return without(rows, VIEWER_COLUMNS[name], self.erased)
                messages = (read_collection(self.spark, self.root, docs) for docs in ("chat_docs", "superchat_docs"))
                return without(rows, "targetId", written_ids(*messages, self.erased))
            return rows
        raise AttributeError(name)

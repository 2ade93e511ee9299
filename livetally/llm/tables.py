"""Reading corpus tables and cutting lineage through the shared work folder."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.session import run_folder, table_path

KEY_PARTS = 64  # parts of a key's rows, one for each bit of a long
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_recorders: list[list[str]] = []  # one for each open `folders_made` block


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One table of a source folder."""
    return spark.read.parquet(table_path(source_dir, name))


def number_rows(frame: DataFrame) -> DataFrame:
    """Each row as the struct doc, with a number of its own; store the result before using the numbers."""
    return frame.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc"))


def _deal_out(rows: DataFrame, key: str, other: str, *values: Column) -> tuple[DataFrame, DataFrame]:
    """The rows with a part of their key, and for each key its aggregates and the bits of the parts in use."""
    parted = rows.withColumn("_part", F.pmod(F.xxhash64(other), F.lit(KEY_PARTS)).cast("int"))
    used = F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("_part"))).alias("_used")
    return parted, parted.groupBy(key).agg(*values, used)


def _join_parts(parted: DataFrame, groups: DataFrame, key: str, how: str) -> DataFrame:
    """Join what is known of each key to all of its parts."""
    parts = F.filter(F.sequence(F.lit(0), F.lit(KEY_PARTS - 1)), lambda part: F.getbit("_used", part) == 1)
    return parted.join(groups.withColumn("_part", F.explode(parts)).drop("_used"), [key, "_part"], how).drop("_part")


def join_group(rows: DataFrame, key: str, other: str, *values: Column) -> DataFrame:
    """Each row with aggregates over all rows of the same key as further columns.

    The rows of a key are dealt out by the column ``other`` for the join, so that a key
    which holds a large share of all rows keeps many tasks busy, not one.
    """
    parted, groups = _deal_out(rows, key, other, *values)
    return _join_parts(parted, groups, key, "inner")


def look_up(rows: DataFrame, key: str, other: str, table: DataFrame) -> DataFrame:
    """Each row with the columns of ``table``'s row of the same key, null if there is none.

    ``table`` has one row for each key. The rows of a key are dealt out as in `join_group`.
    """
    parted, groups = _deal_out(rows, key, other)
    return _join_parts(parted, groups.join(table, key), key, "left")


def store(frame: DataFrame, name: str) -> DataFrame:
    """Write a frame below the shared checkpoint folder and read it back.

    What is built on the result no longer depends on the steps before it, so a
    lost executor never causes them to run again, and row ids given before the
    write stay as they are. From the first stored table on, the session frees the shuffle
    files of every query at its end, as nothing reads them again.
    """
    frame.sparkSession.conf.set(FREE_SHUFFLES, "true")
    folder = run_folder(frame.sparkSession, name)
    for made in _recorders:
        made.append(folder)
    path = f"{folder}/rows"
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def folders_made() -> Iterator[list[str]]:
    """The folders that `store` makes while the block runs, in order."""
    made: list[str] = []
    _recorders.append(made)
    try:
        yield made
    finally:
        _recorders.remove(made)


def delete_folders(spark: SparkSession, folders: list[str]) -> None:
    """Delete folders that `store` made, once nothing is read from them any more."""
    for folder in folders:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)

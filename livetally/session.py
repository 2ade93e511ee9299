"""Session settings and the shared work folder.

Jobs that write tables place them under a run folder inside the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage that
every executor can reach. A local session without that setting gets a fresh
temporary folder; a cluster session without it is refused.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Settings every job relies on. The time zone only affects how instants are
# displayed; periods are computed independently of it. A task keeps the files of up to
# 64 months open, so that rows needn't be sorted by month, and spilled, before they are written.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.maxConcurrentOutputFileWriters": "64",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the job settings to an existing session."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir``. Only a local session without the
    setting gets one of its own, a new temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder on shared storage before running jobs on a cluster"
        )
    root = tempfile.mkdtemp(prefix="livetally-")
    spark.conf.set(CHECKPOINT_CONF, root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def _shared_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, made known to Spark's own checkpoints too."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """The frame computed once and stored in the shared checkpoint folder, so
    that later steps and lost executors never repeat what led to it."""
    _shared_root(df.sparkSession)
    return df.checkpoint()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one job run under the shared checkpoint folder."""
    root = _shared_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    jpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(jpath)
    return path


def table_path(root: str, name: str) -> str:
    """Path of one stored collection or table inside a source folder."""
    return f"{root.rstrip('/')}/{name}.parquet"

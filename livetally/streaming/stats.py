"""Monthly statistics maintained by Structured Streaming.

Documents arrive in insertion order, so events of old months keep arriving
after newer ones, and overlapping exports repeat documents across batches.
No event may be dropped for lateness, so there is no watermark; exact
distinct counts are then kept as follows:

1. the stream removes document copies with ``dropDuplicates`` on the
   document id, whose state lives in the state store (RocksDB, set when the
   session names no provider) and in the checkpoint, so a copy arriving in
   any later batch is dropped;
2. each micro-batch reduces its new documents to the keyed rows the
   statistics are made of (for chats: one row per channel, month and author
   with its chat and member-chat counts) and stores them under
   ``store/period=<month>/batch=<id>``; a retried batch overwrites its own
   folders, so nothing is stored twice;
3. the (channel, month) keys the batch touches are recomputed from the
   stored rows of those keys, reading only the touched months' folders;
4. the stored statistics with those keys replaced are written as a new
   version ``stats/v=<id>``, leaving earlier versions in place.

A restarted query resumes after the last committed batch and reprocesses
at most the one that was running, with the same deduplication state, which
steps 2 and 4 make harmless.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from livetally import schemas
from livetally.functions.text import code_points
from livetally.functions.time import utc_period
from livetally.operators import conform, incremental, metrics
from livetally.session import table_path
from livetally.sources.documents import COLLECTIONS
from livetally.sources.tables import is_directory, months_with_batch, read_version, write_version

CHAT_STORE = schemas.flat_schema("kind string, channelId string, key string, n bigint, m bigint")

STATE_STORE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

SUPERCHAT_STORE = schemas.flat_schema(
    "channelId string, authorChannelId string, amount float, currency string, color string, bodyLength int"
)


def _stream(spark: SparkSession, source_dir: str, name: str, files_per_trigger: int | None) -> DataFrame:
    """A collection of a source folder read as a stream of files. A
    collection stored as a folder streams the files added to it; one stored
    as a single file is picked out of the source folder by its name. Without
    ``files_per_trigger`` a batch takes every file that has arrived, which
    keeps the fixed cost per batch (recompute and version write) rare."""
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(COLLECTIONS[name])
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(source_dir)


def chat_document_keys(chat_docs: DataFrame, ban_docs: DataFrame, deletion_docs: DataFrame) -> DataFrame:
    """One keyed row per document the chat statistics count, with ``kind``
    and ``_id`` first: chats from the history start with a message (key the
    author, n = 1, m = 1 for a member chat), dated bans (key the banned
    author) and dated deletions that were not retracted (key the chat id);
    see ``metrics.chat_key_rows``."""
    chats = metrics.with_period(conform.chat_rows(metrics.since_history(chat_docs))).select(
        F.lit("c").alias("kind"), "_id", "channelId", "period", F.col("authorChannelId").alias("key"),
        F.lit(1).alias("n"), metrics.member_of("membership").cast("int").alias("m"),
    )
    bans = ban_docs.where(F.col("timestamp").isNotNull()).select(
        F.lit("b").alias("kind"), "_id", F.col("originChannelId").alias("channelId"),
        utc_period("timestamp").alias("period"), F.col("channelId").alias("key"),
        F.lit(0).alias("n"), F.lit(0).alias("m"),
    )
    deletions = deletion_docs.where(
        F.col("timestamp").isNotNull() & (F.col("retracted") == F.lit(False))
    ).select(
        F.lit("d").alias("kind"), "_id", F.col("originChannelId").alias("channelId"),
        utc_period("timestamp").alias("period"), F.col("targetId").alias("key"),
        F.lit(0).alias("n"), F.lit(0).alias("m"),
    )
    return chats.unionByName(bans).unionByName(deletions)


def chat_batch_keys(batch: DataFrame) -> DataFrame:
    """New documents of a batch reduced to partial counts per key."""
    return batch.groupBy("kind", "channelId", "period", "key").agg(
        F.sum("n").cast("long").alias("n"), F.sum("m").cast("long").alias("m")
    )


def superchat_documents(superchat_docs: DataFrame) -> DataFrame:
    """The columns the revenue statistics need, one row per paid message from
    the history start, with ``_id`` first and the text length in place of
    the text."""
    rows = conform.superchat_rows(metrics.since_history(superchat_docs))
    return rows.select(
        "_id", "timestamp", "channelId", "authorChannelId", "amount", "currency", "color",
        code_points("body").alias("bodyLength"),
    ).withColumn("period", utc_period("timestamp"))


def superchat_stats_of_store(rows: DataFrame, rates: DataFrame) -> DataFrame:
    """Superchat statistics of stored paid messages (each stored once)."""
    once = rows.select(*metrics.SUPERCHAT_METRIC_INPUT[:-1], "bodyLength")
    return metrics.superchat_stats_of_priced(metrics.with_yen(once, rates))


def batch_updater(
    store: str,
    stats: str,
    store_schema: T.StructType,
    stats_schema: T.StructType,
    reduce_batch: Callable[[DataFrame], DataFrame],
    recompute: Callable[[DataFrame], DataFrame],
) -> Callable[[DataFrame, int], None]:
    """The function run on every micro-batch (see the module notes). The
    store is laid out as ``period=<month>/batch=<id>``, so a batch lists and
    reads only the folders of the months it touches, however many batches
    came before."""
    stored_schema = T.StructType(
        list(store_schema.fields)
        + [T.StructField("period", T.StringType()), T.StructField("batch", T.LongType())]
    )

    def read(spark: SparkSession, paths: list[str]) -> DataFrame:
        return spark.read.schema(stored_schema).option("basePath", store).parquet(*paths)

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        reduced = reduce_batch(batch).where(F.col("period").isNotNull())
        (
            reduced.withColumn("batch", F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("period", "batch")
            .parquet(store)
        )
        months = months_with_batch(spark, store, batch_id)
        previous = read_version(spark, stats, stats_schema, before=batch_id)
        if not months:
            merged = previous if previous is not None else spark.createDataFrame([], stats_schema)
        else:
            arrived = read(spark, [f"{store}/period={m}/batch={batch_id}" for m in months])
            touched = arrived.select("channelId", "period").distinct()
            every = read(spark, [f"{store}/period={m}" for m in months])
            recomputed = recompute(incremental.of_keys(every, touched))
            merged = recomputed if previous is None else incremental.merge(previous, recomputed, touched)
        write_version(merged.select(*stats_schema.fieldNames()), stats, batch_id)

    return update


def _use_rocksdb(spark: SparkSession) -> None:
    """Deduplication state grows with the documents seen, so keep it in
    RocksDB on the executors' disks unless the session names a provider."""
    if not spark.conf.get(STATE_STORE_PROVIDER, None):
        spark.conf.set(STATE_STORE_PROVIDER, ROCKSDB_PROVIDER)


def _start(rows: DataFrame, update, out: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(update).option("checkpointLocation", f"{out}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_chat_stats(
    spark: SparkSession,
    source_dir: str,
    out: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the chat statistics stream over the chat, ban and deletion
    collections of a source folder. ``out`` holds the checkpoint, the
    stored keyed counts and the statistics versions."""
    _use_rocksdb(spark)
    rows = chat_document_keys(
        _stream(spark, source_dir, "chat_docs", files_per_trigger),
        _stream(spark, source_dir, "ban_docs", files_per_trigger),
        _stream(spark, source_dir, "deletion_docs", files_per_trigger),
    ).dropDuplicates(["kind", "_id"])
    update = batch_updater(
        f"{out}/store", f"{out}/stats", CHAT_STORE, schemas.CHAT_STATS, chat_batch_keys, metrics.chat_stats_of_keys
    )
    return _start(rows, update, out, available_now)


def start_superchat_stats(
    spark: SparkSession,
    source_dir: str,
    out: str,
    rates: DataFrame,
    files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the superchat statistics stream; ``rates`` is a fixed table."""
    _use_rocksdb(spark)
    rows = superchat_documents(_stream(spark, source_dir, "superchat_docs", files_per_trigger))
    rows = rows.dropDuplicates(["_id"])
    update = batch_updater(
        f"{out}/store", f"{out}/stats", SUPERCHAT_STORE, schemas.SUPERCHAT_STATS,
        lambda batch: batch.drop("_id", "timestamp"),
        lambda stored: superchat_stats_of_store(stored, rates),
    )
    return _start(rows, update, out, available_now)


def current_stats(spark: SparkSession, out: str, schema: T.StructType) -> DataFrame:
    """The latest statistics a stream has written (empty before its first
    batch)."""
    latest = read_version(spark, f"{out}/stats", schema)
    return latest if latest is not None else spark.createDataFrame([], schema)

"""Edition jobs: ingest the Raw edition by month, promote it to Complete,
publish the pseudonymous Standard edition and the Elements CSV tables.

An edition folder holds one sub-folder per table: ``chats`` and
``superchats`` partitioned by ``period``, and ``ban_events`` and
``deletion_events`` whole. Every write replaces what it is responsible for
(the selected months, or a whole table), so rerunning a job after a stop
leaves the same tables and never doubles a month. Ingests leave out the viewers
who were erased from the Raw edition (`plans/erasure.py`).

Jobs that report what they wrote count the rows read back from storage.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally import schemas
from livetally.constants import HISTORY_START
from livetally.functions.privacy import publishing_salt
from livetally.functions.time import utc_period
from livetally.operators import conform, editions, metrics, privacy
from livetally.operators.erasure import without
from livetally.operators.months import Month, months_frame, select_months, within
from livetally.plans.incremental import ARRIVAL_CUTOFF
from livetally.plans.metrics import history_chats, history_superchats
from livetally.plans.roster import channel_index
from livetally.session import configure, run_folder
from livetally.sources.csv import read_csv_table, write_csv_months, write_csv_table
from livetally.sources.documents import Sources
from livetally.sources.exports import read_keyed_chat_exports
from livetally.sources.tables import (
    check_schema,
    delete_folder,
    erased_viewers,
    glob_to_regex,
    is_directory,
    read_months,
    read_snapshot,
    stored_months,
    write_months,
    write_snapshot,
)

# When the collection ended, the "now" of ingest jobs that are called without one.
# The command line uses the clock.
RUN_NOW = datetime(2022, 10, 5, tzinfo=timezone.utc)

FACT_SCHEMAS = {"chats": schemas.CHATS, "superchats": schemas.SUPERCHATS}
SNAPSHOT_SCHEMAS = {"ban_events": schemas.BANS, "deletion_events": schemas.DELETIONS}
STANDARD_FACT_SCHEMAS = {"chats": schemas.STANDARD_CHATS, "superchats": schemas.STANDARD_SUPERCHATS}
STANDARD_SNAPSHOT_SCHEMAS = {"ban_events": schemas.BANS, "deletion_events": schemas.DELETIONS}


def _src(spark: SparkSession, source_dir: str) -> Sources:
    configure(spark)
    return Sources(spark, source_dir)


def _periods(months: list[Month]) -> list[str]:
    return [m[0] for m in months]


# Raw edition --------------------------------------------------------------


def ingest_chats(spark: SparkSession, src: Sources, raw: str, months: list[Month]) -> str:
    """Replace the selected months of the Raw chat table."""
    path = f"{raw}/chats"
    docs = src.without_viewers(erased_viewers(spark, raw)).chat_docs
    write_months(editions.raw_chats(docs, months), path, _periods(months))
    return path


def ingest_superchats(spark: SparkSession, src: Sources, raw: str, months: list[Month]) -> str:
    """Replace the selected months of the Raw superchat table."""
    path = f"{raw}/superchats"
    docs = src.without_viewers(erased_viewers(spark, raw)).superchat_docs
    write_months(editions.raw_superchats(docs, months), path, _periods(months))
    return path


def ingest_moderation(src: Sources, raw: str) -> dict[str, str]:
    """Replace both Raw moderation tables whole, undated events included."""
    src = src.without_viewers(erased_viewers(src.spark, raw))
    paths = {"ban_events": f"{raw}/ban_events", "deletion_events": f"{raw}/deletion_events"}
    write_snapshot(conform.conform_bans(src.ban_docs), paths["ban_events"])
    write_snapshot(conform.conform_deletions(src.deletion_docs), paths["deletion_events"])
    return paths


def _read_fact(spark: SparkSession, path: str, table: str, periods: list[str] | None = None) -> DataFrame:
    df = read_months(spark, path, FACT_SCHEMAS[table])
    return df if periods is None else df.where(F.col("period").isin(periods))


def ingest_chat_months_job(
    spark: SparkSession,
    source_dir: str,
    out: str | None = None,
    now: datetime = RUN_NOW,
    recent: int = 2,
    skip_current: bool = True,
) -> DataFrame:
    """Conform the chats of the selected months, replace those months of the
    Raw chat table and return them as stored."""
    src = _src(spark, source_dir)
    months = select_months(now, recent, skip_current)
    path = ingest_chats(spark, src, out or run_folder(spark, "raw"), months)
    return _read_fact(spark, path, "chats", _periods(months))


def ingest_superchat_months_job(
    spark: SparkSession,
    source_dir: str,
    out: str | None = None,
    now: datetime = RUN_NOW,
    recent: int = 2,
    skip_current: bool = True,
) -> DataFrame:
    """Conform the paid messages of the selected months, replace those months
    of the Raw superchat table and return them as stored."""
    src = _src(spark, source_dir)
    months = select_months(now, recent, skip_current)
    path = ingest_superchats(spark, src, out or run_folder(spark, "raw"), months)
    return _read_fact(spark, path, "superchats", _periods(months))


def _snapshot_counts(spark: SparkSession, paths: dict[str, str], **labels) -> list[DataFrame]:
    return [
        editions.row_count(read_snapshot(spark, path, SNAPSHOT_SCHEMAS[target]), **labels, target=target)
        for target, path in paths.items()
    ]


def ingest_moderation_snapshots_job(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Replace both Raw moderation tables and report their row counts."""
    src = _src(spark, source_dir)
    paths = ingest_moderation(src, out or run_folder(spark, "raw"))
    return editions.stack(_snapshot_counts(spark, paths))


def _month_counts(spark: SparkSession, path: str, table: str, months: list[Month]) -> DataFrame:
    """Rows per selected month of a stored fact table, 0 for an empty month."""
    stored = _read_fact(spark, path, table, _periods(months)).groupBy("period").agg(
        F.count(F.lit(1)).alias("rows")
    )
    return months_frame(spark, months).join(stored, "period", "left").select(
        F.lit(table).alias("target"), "period", F.coalesce(F.col("rows"), F.lit(0)).alias("rows")
    )


def refresh_months_job(
    spark: SparkSession,
    source_dir: str,
    out: str | None = None,
    now: datetime = RUN_NOW,
    recent: int = 1,
    skip_current: bool = False,
) -> DataFrame:
    """Routine ingest: the selected months of both fact tables and both whole
    moderation tables, with the rows written per table and month."""
    src = _src(spark, source_dir)
    raw = out or run_folder(spark, "raw")
    months = select_months(now, recent, skip_current)
    chats = ingest_chats(spark, src, raw, months)
    superchats = ingest_superchats(spark, src, raw, months)
    moderation = ingest_moderation(src, raw)
    parts = [_month_counts(spark, chats, "chats", months), _month_counts(spark, superchats, "superchats", months)]
    parts += [df.select("target", F.lit(None).cast("string").alias("period"), "rows")
              for df in _snapshot_counts(spark, moderation)]
    return editions.stack(parts)


def build_raw(spark: SparkSession, src: Sources, raw: str, now: datetime = RUN_NOW) -> str:
    """The whole Raw edition: every month of history and both moderation
    tables."""
    months = select_months(now, -1, False)
    ingest_chats(spark, src, raw, months)
    ingest_superchats(spark, src, raw, months)
    ingest_moderation(src, raw)
    return raw


# Complete edition ---------------------------------------------------------


def _chosen(pattern: str, months: list[Month] | None) -> str:
    """A regular expression for the given months, or else for those matching a month pattern."""
    return glob_to_regex(pattern) if months is None else f"^({'|'.join(_periods(months))})$"


def promote(spark: SparkSession, raw: str, complete: str, pattern: str = "*", months: list[Month] | None = None) -> None:
    """Copy the Raw months matching the month pattern (or those given) and both moderation
    tables into the Complete edition unchanged, after checking each against
    its declared schema. All other months are left as they are."""
    regex = _chosen(pattern, months)
    for table, schema in FACT_SCHEMAS.items():
        stored = spark.read.parquet(f"{raw}/{table}")
        check_schema(stored.drop("period"), schema, f"Raw {table}")
        periods = stored_months(spark, f"{raw}/{table}", regex)
        if periods:
            rows = read_months(spark, f"{raw}/{table}", schema, regex)
            write_months(rows, f"{complete}/{table}", periods)
    for table, schema in SNAPSHOT_SCHEMAS.items():
        stored = check_schema(spark.read.parquet(f"{raw}/{table}"), schema, f"Raw {table}")
        write_snapshot(stored, f"{complete}/{table}")


def promote_complete_edition_job(
    spark: SparkSession, source_dir: str, out: str | None = None, pattern: str = "2022-0[4-6]"
) -> DataFrame:
    """Builds the Raw edition, promotes the months matching the pattern to
    Complete and returns the Complete chats of those months."""
    src = _src(spark, source_dir)
    root = out or run_folder(spark, "editions")
    build_raw(spark, src, f"{root}/raw")
    promote(spark, f"{root}/raw", f"{root}/complete", pattern)
    return read_months(spark, f"{root}/complete/chats", schemas.CHATS, glob_to_regex(pattern))


# Standard edition ---------------------------------------------------------


def _publish_months(rows: DataFrame, path: str, regex: str | None = None) -> None:
    """Replace the stored months matching the pattern, those without rows included."""
    write_months(rows, path, stored_months(rows.sparkSession, path, regex))


def publish_standard(spark: SparkSession, chats: DataFrame, superchats: DataFrame, bans: DataFrame,
                     deletions: DataFrame, standard: str, salt: str, pattern: str = "*",
                     months: list[Month] | None = None) -> dict[str, str]:
    """Write the Standard edition from Raw rows with a ``period``: facts by
    month, moderation whole. Of the months matching the pattern (or those given), those that the
    Raw rows no longer have are emptied; the other months stay as they are."""
    regex = _chosen(pattern, months)
    of_months = lambda rows: rows.where(F.col("period").rlike(regex))
    paths = {t: f"{standard}/{t}" for t in ("chats", "superchats", "ban_events", "deletion_events")}
    _publish_months(editions.standard_chats(of_months(chats), salt), paths["chats"], regex)
    _publish_months(editions.standard_superchats(of_months(superchats), salt), paths["superchats"], regex)
    write_snapshot(privacy.publish_bans(bans, salt), paths["ban_events"])
    write_snapshot(privacy.publish_deletions(deletions), paths["deletion_events"])
    return paths


def _standard_counts(spark: SparkSession, paths: dict[str, str], **labels) -> list[DataFrame]:
    out = []
    for target, path in paths.items():
        if target in STANDARD_FACT_SCHEMAS:
            df = read_months(spark, path, STANDARD_FACT_SCHEMAS[target])
        else:
            df = read_snapshot(spark, path, STANDARD_SNAPSHOT_SCHEMAS[target])
        out.append(editions.row_count(df, **labels, target=target))
    return out


def publish_standard_edition_job(
    spark: SparkSession, source_dir: str, out: str | None = None, salt: str | None = None
) -> DataFrame:
    """Publish the Standard edition from the documents and report each
    table's row count."""
    src = _src(spark, source_dir)
    paths = publish_standard(
        spark, history_chats(src), history_superchats(src), conform.conform_bans(src.ban_docs), conform.conform_deletions(src.deletion_docs),
        out or run_folder(spark, "standard"), publishing_salt(salt),
    )
    return editions.stack(_standard_counts(spark, paths))


def _all_history(df: DataFrame) -> DataFrame:
    return df.where(F.col("timestamp") >= F.lit(HISTORY_START))


def publish_chats_job(spark: SparkSession, source_dir: str, out: str | None = None,
                      salt: str | None = None) -> DataFrame:
    """Write Standard chats by month and return them as stored."""
    src = _src(spark, source_dir)
    path = out or run_folder(spark, "standard-chats")
    _publish_months(editions.standard_chats(history_chats(src), publishing_salt(salt)), path)
    return read_months(spark, path, schemas.STANDARD_CHATS).drop("period")


def publish_superchats_job(spark: SparkSession, source_dir: str, out: str | None = None,
                           salt: str | None = None) -> DataFrame:
    """Write Standard superchats by month and return them as stored."""
    src = _src(spark, source_dir)
    path = out or run_folder(spark, "standard-superchats")
    _publish_months(editions.standard_superchats(history_superchats(src), publishing_salt(salt)), path)
    return read_months(spark, path, schemas.STANDARD_SUPERCHATS).drop("period")


def publish_bans_job(spark: SparkSession, source_dir: str, out: str | None = None,
                     salt: str | None = None) -> DataFrame:
    """Write the Standard ban table whole and return it as stored."""
    src = _src(spark, source_dir)
    path = out or run_folder(spark, "standard-bans")
    write_snapshot(privacy.publish_bans(conform.conform_bans(src.ban_docs), publishing_salt(salt)), path)
    return read_snapshot(spark, path, schemas.BANS)


def publish_deletions_job(spark: SparkSession, source_dir: str, out: str | None = None) -> DataFrame:
    """Write the Standard deletion table whole and return it as stored."""
    src = _src(spark, source_dir)
    path = out or run_folder(spark, "standard-deletions")
    write_snapshot(privacy.publish_deletions(conform.conform_deletions(src.deletion_docs)), path)
    return read_snapshot(spark, path, schemas.DELETIONS)


def stats_from_standard_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """The monthly chat and moderation statistics computed from Standard
    rows, as a public user of that edition computes them. The rows are
    derived from the documents in flight; copies of a document are removed
    after projecting to the few Standard columns."""
    src, salt = _src(spark, source_dir), publishing_salt(salt)
    chats = privacy.publish_chats(history_chats(src), salt)
    bans = privacy.publish_bans(conform.ban_events(src.ban_docs), salt)
    deletions = privacy.publish_deletions(conform.deletion_events(src.deletion_docs))
    return metrics.chat_stats(chats, bans, deletions)


# Reading stored months ----------------------------------------------------


def scan_periods_job(
    spark: SparkSession,
    source_dir: str,
    out: str | None = None,
    period_regex: str = "^2022-0[1-3]$",
    columns: tuple[str, ...] = ("period", "authorChannelId", "channelId", "membership"),
) -> DataFrame:
    """Ingests all chat history into a Raw chat table, then reads back the
    months matching the pattern with a column subset; only the matching
    month folders are listed and only the named columns are read."""
    src = _src(spark, source_dir)
    path = ingest_chats(spark, src, out or run_folder(spark, "raw"), select_months(RUN_NOW, -1, False))
    return read_months(spark, path, schemas.CHATS, period_regex, list(columns))


def scan_month_range_job(
    spark: SparkSession,
    source_dir: str,
    now: datetime = datetime(2022, 7, 10, 12, tzinfo=timezone.utc),
    recent: int = -1,
    skip_current: bool = True,
) -> DataFrame:
    """The months an ingest run covers, with the chat document rows (copies
    counted) in each."""
    src = _src(spark, source_dir)
    months = select_months(now, recent, skip_current)
    docs = src.chat_docs.where(within("timestamp", months))
    counts = docs.select(utc_period("timestamp").alias("period")).groupBy("period").agg(
        F.count(F.lit(1)).alias("documents")
    )
    return months_frame(spark, months).join(counts, "period", "left").select(
        "period", "lo", "hi", F.coalesce(F.col("documents"), F.lit(0)).alias("documents")
    )


# Releases -----------------------------------------------------------------


def metrics_of_months(spark: SparkSession, complete: str, periods: list[str], rates: DataFrame) -> dict[str, DataFrame]:
    """Both metric tables for the given months, computed from a stored Complete edition."""
    chats, superchats = (_read_fact(spark, f"{complete}/{table}", table, periods) for table in FACT_SCHEMAS)
    in_months = utc_period("timestamp").isin(periods)  # history starts within its first month, moderation before
    bans, deletions = (read_snapshot(spark, f"{complete}/{table}", schema).where(in_months) for table, schema in SNAPSHOT_SCHEMAS.items())
    return {
        "chat_stats": metrics.chat_stats(_all_history(chats), bans, deletions).select(*schemas.CHAT_STATS.fieldNames()),
        "superchat_stats": metrics.superchat_stats(_all_history(superchats), rates).select(*schemas.SUPERCHAT_STATS.fieldNames()),
    }


def release(spark: SparkSession, src: Sources, root: str, months: list[Month], salt: str) -> dict[str, str]:
    """Carry months of the documents through all editions and both metric tables.

    Replaces these months in the Raw, Complete and Standard facts, both moderation tables
    whole, and then the months' metrics, computed from the stored Complete edition. A month
    without documents ends up empty. Every step replaces what it writes, so a
    release that stopped is repeated from the start and leaves each month once.
    Returns the folders of the metric tables.
    """
    raw, complete, standard, elements = (f"{root}/{e}" for e in ("raw", "complete", "standard", "elements"))
    ingest_chats(spark, src, raw, months)
    ingest_superchats(spark, src, raw, months)
    ingest_moderation(src, raw)
    promote(spark, raw, complete, months=months)

    periods = _periods(months)
    chats, superchats = (_read_fact(spark, f"{complete}/{table}", table, periods) for table in FACT_SCHEMAS)
    bans, deletions = (read_snapshot(spark, f"{complete}/{table}", schema) for table, schema in SNAPSHOT_SCHEMAS.items())
    publish_standard(spark, chats, superchats, bans, deletions, standard, salt, months=months)

    tables = metrics_of_months(spark, complete, periods, src.rate_snapshot)
    for name, stats in tables.items():
        write_csv_months(stats, f"{elements}/{name}", periods)
    return {name: f"{elements}/{name}" for name in tables}


def release_months_job(
    spark: SparkSession,
    source_dir: str,
    out: str | None = None,
    now: datetime = RUN_NOW,
    recent: int = 2,
    skip_current: bool = True,
    first_release: datetime = ARRIVAL_CUTOFF,
    salt: str | None = None,
) -> DataFrame:
    """Routine release of the selected months into all editions and the metric
    tables. Where ``out`` has no metric tables yet, all months are released first from
    the documents inserted before ``first_release``. Returns both stored metric tables joined."""
    src, salt = _src(spark, source_dir), publishing_salt(salt)
    root = out or run_folder(spark, "release")
    if not is_directory(spark, f"{root}/elements/superchat_stats"):
        release(spark, Sources(spark, source_dir, inserted_before=first_release), root, select_months(now, -1, False), salt)
    paths = release(spark, src, root, select_months(now, recent, skip_current), salt)
    return metrics.join_period_stats(
        read_csv_table(spark, paths["chat_stats"], schemas.CHAT_STATS),
        read_csv_table(spark, paths["superchat_stats"], schemas.SUPERCHAT_STATS),
    )


def ingest_exports(
    spark: SparkSession,
    exports: str,
    out: str | None = None,
    now: datetime = RUN_NOW,
    recent: int = -1,
    skip_current: bool = False,
) -> DataFrame:
    """Ingest chats from JSON-lines export files into the Raw chat table and
    return the selected months as stored. Chats whose message isn't text are
    dropped; an absent membership is a non-member's, an explicit null stays null. The
    exports are parsed once, into a table that is deleted after the ingest."""
    configure(spark)
    months = select_months(now, recent, skip_current)
    raw = out or run_folder(spark, "raw")
    path = f"{raw}/chats"
    parsed = run_folder(spark, "parsed-exports")
    write_snapshot(read_keyed_chat_exports(spark, exports).where(within("timestamp", months)), parsed)
    docs, erased = read_snapshot(spark, parsed, schemas.CHAT_DOCS), erased_viewers(spark, raw)
    kept = docs if erased is None else without(docs, "authorChannelId", erased)
    write_months(editions.raw_chats(kept, months, absent=None), path, _periods(months))
    delete_folder(spark, parsed)
    return _read_fact(spark, path, "chats", _periods(months))


# All editions -------------------------------------------------------------


def build_editions_job(
    spark: SparkSession,
    source_dir: str,
    out: str | None = None,
    now: datetime = RUN_NOW,
    recent: int = -1,
    skip_current: bool = False,
    pattern: str = "*",
    salt: str | None = None,
) -> DataFrame:
    """Builds the Raw, Complete, Standard and Elements editions into one
    folder and reports the rows of every written table. The later editions
    are computed from the stored Raw tables, which hold each document once, and
    cover the months matching the pattern."""
    src, salt = _src(spark, source_dir), publishing_salt(salt)
    root = out or run_folder(spark, "editions")
    raw, complete, standard, elements = (f"{root}/{e}" for e in ("raw", "complete", "standard", "elements"))
    months = select_months(now, recent, skip_current)
    facts = {"chats": ingest_chats(spark, src, raw, months),
             "superchats": ingest_superchats(spark, src, raw, months)}
    snapshots = ingest_moderation(src, raw)
    promote(spark, raw, complete, pattern)

    chosen = glob_to_regex(pattern)
    chats = read_months(spark, facts["chats"], schemas.CHATS, chosen)
    superchats = read_months(spark, facts["superchats"], schemas.SUPERCHATS, chosen)
    bans = read_snapshot(spark, snapshots["ban_events"], schemas.BANS)
    deletions = read_snapshot(spark, snapshots["deletion_events"], schemas.DELETIONS)
    standard_paths = publish_standard(spark, chats, superchats, bans, deletions, standard, salt, pattern)

    tables = {
        "channels": (channel_index(src), schemas.CHANNELS),
        "chat_stats": (metrics.chat_stats(_all_history(chats), bans, deletions), schemas.CHAT_STATS),
        "superchat_stats": (metrics.superchat_stats(_all_history(superchats), src.rate_snapshot),
                            schemas.SUPERCHAT_STATS),
    }
    counts = []
    for edition, base in (("raw", raw), ("complete", complete)):
        for table in FACT_SCHEMAS:
            counts.append(editions.row_count(_read_fact(spark, f"{base}/{table}", table), edition=edition,
                                             target=table))
        counts += _snapshot_counts(spark, {t: f"{base}/{t}" for t in SNAPSHOT_SCHEMAS}, edition=edition)
    counts += _standard_counts(spark, standard_paths, edition="standard")
    for name, (df, schema) in tables.items():
        write_csv_table(df.select(*schema.fieldNames()), f"{elements}/{name}")
        counts.append(editions.row_count(read_csv_table(spark, f"{elements}/{name}", schema),
                                         edition="elements", target=name))
    return editions.stack(counts)

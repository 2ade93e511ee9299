"""Row-level jobs over a folder of document exports: conforming, enrichment,
moderation flags, pseudonyms and data-quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from livetally.functions.privacy import member_flag, publishing_salt
from livetally.functions.text import code_points, flatten_runs, replace_custom_emoji
from livetally.operators import conform, exposure, metrics, moderation, money, outages, quality
from livetally.plans.metrics import history_chats
from livetally.session import configure, run_folder
from livetally.sources.documents import Sources
from livetally.sources.tables import read_snapshot, write_snapshot


def _src(spark: SparkSession, source_dir: str) -> Sources:
    configure(spark)
    return Sources(spark, source_dir)


def conform_chats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chat documents as the eleven Raw chat columns, one row per document; chats without a message are dropped."""
    return conform.conform_chats(_src(spark, source_dir).chat_docs)


def conform_superchats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid-message documents as the eleven Raw superchat columns, one row per document."""
    return conform.conform_superchats(_src(spark, source_dir).superchat_docs)


def conform_bans_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ban documents as the four ban columns, one row per document."""
    return conform.conform_bans(_src(spark, source_dir).ban_docs)


def conform_deletions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deletion documents as the five deletion columns, one row per document."""
    return conform.conform_deletions(_src(spark, source_dir).deletion_docs)


def mask_outage_windows_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Membership of every chat document, filled and masked inside the collector's outages."""
    docs = _src(spark, source_dir).chat_docs.select("_id", "id", "timestamp", "membership")
    return conform.mask_outage_windows(docs)


def replace_custom_emoji_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Chat messages with custom-emoji spans replaced, one row per document."""
    docs = conform.distinct_documents(_src(spark, source_dir).chat_docs.select("_id", "id", "message"))
    return docs.select("id", replace_custom_emoji("message").alias("body"))


def flatten_message_runs_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Structured message runs as plain message text."""
    runs = _src(spark, source_dir).message_runs
    return runs.select("id", flatten_runs("runs").alias("text"))


def _chats(src: Sources, columns: list[str]) -> DataFrame:
    """Conformed chats projected to a few columns, one row per document: the
    copies are removed after projecting, so message text is never shuffled."""
    return metrics.one_per_document(conform.chat_rows(src.chat_docs), columns)


def _superchats(src: Sources, columns: list[str]) -> DataFrame:
    return metrics.one_per_document(conform.superchat_rows(src.superchat_docs), columns)


def convert_currency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every paid message in whole yen, rounded per row."""
    src = _src(spark, source_dir)
    return money.convert_currency(_superchats(src, ["id", "currency", "amount"]), src.rate_snapshot)


def normalize_currency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every currency value seen in paid messages with its three-letter code."""
    return money.normalize_currency(_src(spark, source_dir).superchat_docs)


def decode_tier_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Colour and significance of every paid message from its header colour code."""
    return money.decode_tier(_src(spark, source_dir).superchat_docs)


def weigh_impact_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Impact weight and text length of every paid message."""
    return money.weigh_impact(conform.superchat_rows(_src(spark, source_dir).superchat_docs))


def measure_body_length_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text length of every paid message in code points, null without text."""
    return money.measure_body_length(conform.superchat_rows(_src(spark, source_dir).superchat_docs))


def tier_by_amount_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The published colour tier of every yen and dollar paid message from its amount."""
    return money.tier_by_amount(_superchats(_src(spark, source_dir), ["id", "currency", "amount"]))


def overlong_superchats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yen and dollar paid messages whose text is longer than their amount allows."""
    rows = conform.superchat_rows(_src(spark, source_dir).superchat_docs)
    return money.overlong_superchats(rows.select("_id", "currency", "amount", "body").distinct())


def find_label_outages_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time spans in which the collector lost the chats' membership labels."""
    docs = _src(spark, source_dir).chat_docs
    return outages.find_label_outages(docs.select("_id", "timestamp", "membership").distinct())


def reidentification_risk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudonymous viewers whom the public chat replay would unmask, by precision of the timestamps.

    Real ids stand in for the pseudonyms, as both tell the same viewers apart."""
    chats = history_chats(_src(spark, source_dir)).select(
        "_id", "timestamp", "period", "authorChannelId", "videoId", "channelId",
        member_flag("membership").alias("isMember"), code_points("body").alias("bodyLength"),
    )
    return exposure.reidentification_risk(chats.distinct())


def tier_consistency_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yen and dollar paid messages whose stated tier disagrees with the amount bands."""
    columns = ["id", "currency", "amount", "color", "significance"]
    return money.tier_consistency(_superchats(_src(spark, source_dir), columns))


def check_rate_coverage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currencies of paid messages without a usable exchange rate, checked before revenue metrics."""
    src = _src(spark, source_dir)
    return money.rate_coverage(src.superchat_docs, src.rate_snapshot)


def flag_membership_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every chat with its nullable member flag."""
    return moderation.flag_membership(_chats(_src(spark, source_dir), ["id", "membership"]))


def membership_tenure_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every chat with its membership tenure range in months."""
    return moderation.membership_tenure(_chats(_src(spark, source_dir), ["id", "membership"]))


def flag_deleted_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every chat, marked when a moderator deleted it and did not retract."""
    src = _src(spark, source_dir)
    return moderation.flag_deleted(_chats(src, ["id"]), conform.deletion_events(src.deletion_docs))


def flag_banned_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every chat, marked when its author was banned in the same video."""
    src = _src(spark, source_dir)
    chats = _chats(src, ["id", "authorChannelId", "videoId"])
    return moderation.flag_banned(chats, conform.ban_events(src.ban_docs))


def first_ban_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first of repeated bans of each author in each video."""
    return moderation.first_ban_events(conform.conform_bans(_src(spark, source_dir).ban_docs))


def first_deletion_events_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first of repeated deletions of each chat."""
    return moderation.first_deletion_events(conform.conform_deletions(_src(spark, source_dir).deletion_docs))


def pseudonymize_authors_job(spark: SparkSession, source_dir: str, salt: str | None = None) -> DataFrame:
    """Every author id of chats, paid messages and bans with its pseudonym."""
    from livetally.operators.privacy import pseudonymize_authors

    src = _src(spark, source_dir)
    ids = (
        src.chat_docs.select("authorChannelId")
        .unionByName(src.superchat_docs.select("authorChannelId"))
        .unionByName(src.ban_docs.select(F.col("channelId").alias("authorChannelId")))
    )
    return pseudonymize_authors(ids, publishing_salt(salt))


def validate_chat_documents_job(
    spark: SparkSession, source_dir: str, out: str | None = None
) -> DataFrame:
    """Checks every chat document before ingest: writes the problems found to
    ``<out>/quarantine`` and one copy of each document that ingest keeps
    whole, unchanged, to ``<out>/valid``; returns the problems as written."""
    src = _src(spark, source_dir)
    out = out or run_folder(spark, "validated")
    problems = quality.chat_problems(src.chat_docs)
    write_snapshot(problems, f"{out}/quarantine")
    stored = read_snapshot(spark, f"{out}/quarantine", problems.schema)
    write_snapshot(quality.valid_chat_documents(src.chat_docs), f"{out}/valid")
    return stored


def late_document_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents per collection and month, and those inserted after their month ended."""
    src = _src(spark, source_dir)
    return quality.late_document_counts(
        {
            "chats": src.chat_docs,
            "superchats": src.superchat_docs,
            "bans": src.ban_docs,
            "deletions": src.deletion_docs,
        }
    )


def approx_chat_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly chat counts with sketched distinct chatters and members, for dashboards."""
    src = _src(spark, source_dir)
    chats = metrics.with_period(conform.chat_rows(metrics.since_history(src.chat_docs)))
    return quality.approx_chat_stats(chats)


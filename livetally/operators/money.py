"""Paid-message enrichment: yen conversion, currency codes, tiers and impact.

Every lookup of a fixed table (symbols, tiers, bands, impact) is a literal
map or CASE expression evaluated inside the scan's code-generated stage; only
the rate table, which is data, is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.constants import TIER_TEXT_LIMITS
from livetally.functions.money import currency_code, impact_of, tier_by_band, tier_of_header
from livetally.functions.text import code_points
from livetally.operators.metrics import with_yen


def convert_currency(superchats: DataFrame, rates: DataFrame) -> DataFrame:
    """Each paid message in whole yen, rounded per row before any sum."""
    return with_yen(superchats.select("id", "currency", "amount"), rates).select(
        "id", "currency", "amount", "rate", "amountJPY"
    )


def normalize_currency(docs: DataFrame) -> DataFrame:
    """Each distinct currency value seen, with its three-letter code."""
    seen = docs.where(F.col("currency").isNotNull()).select("currency").distinct()
    return seen.select("currency", currency_code("currency").alias("code"))


def decode_tier(docs: DataFrame) -> DataFrame:
    """Colour and significance decoded from the header colour code, one row
    per document; unknown codes give nulls."""
    colour, level = tier_of_header("headerBackgroundColor")
    return (
        docs.select("_id", "id", "headerBackgroundColor")
        .distinct()
        .select("id", "headerBackgroundColor", colour.alias("color"), level.alias("significance"))
    )


def _once(rows: DataFrame, *columns) -> DataFrame:
    """The columns, once per document when rows still have copies and ``_id``."""
    return rows.select("_id", *columns).distinct().drop("_id") if "_id" in rows.columns else rows.select(*columns)


def weigh_impact(superchats: DataFrame) -> DataFrame:
    """Impact weight from significance and the text length (null without
    text)."""
    return _once(
        superchats, "id", "significance", impact_of("significance").alias("impact"), code_points("body").alias("bodylength")
    )


def measure_body_length(superchats: DataFrame) -> DataFrame:
    """Text length in code points, null without text."""
    return _once(superchats, "id", code_points("body").alias("bodyLength"))


def tier_by_amount(superchats: DataFrame) -> DataFrame:
    """The published tier of yen and dollar paid messages from their amount
    bands; other currencies give no row."""
    colour, level = tier_by_band("currency", "amount")
    return superchats.where(F.col("currency").isin("JPY", "USD")).select(
        "id", "currency", "amount", colour.alias("tierColor"), level.alias("tierSignificance")
    )


def overlong_superchats(superchats: DataFrame, limits: tuple[int, ...] = TIER_TEXT_LIMITS) -> DataFrame:
    """Yen and dollar paid messages whose text has more code points than the
    tier of their amount allows. ``superchats`` holds one row per document with
    ``_id``; other currencies and amounts outside every band aren't checked."""
    _, level = tier_by_band("currency", "amount")
    longest = F.try_element_at(F.array(*[F.lit(limit) for limit in limits]), F.col("tierSignificance").cast("int"))
    return superchats.select(
        "_id", "currency", "amount", level.alias("tierSignificance"), F.coalesce(code_points("body"), F.lit(0)).alias("bodyLength")
    ).withColumn("maxLength", longest).where(F.col("bodyLength") > F.col("maxLength"))


def tier_consistency(superchats: DataFrame) -> DataFrame:
    """Yen and dollar paid messages whose stated colour or significance
    disagrees with the amount bands, or whose amount is in no band."""
    colour, level = tier_by_band("currency", "amount")
    tiered = superchats.where(F.col("currency").isin("JPY", "USD")).select(
        "id", "currency", "amount", "color", "significance",
        colour.alias("tierColor"), level.alias("tierSignificance"),
    )
    disagrees = (
        F.col("tierSignificance").isNull()
        | ~F.col("color").eqNullSafe(F.col("tierColor"))
        | ~F.col("significance").eqNullSafe(F.col("tierSignificance"))
    )
    return tiered.where(disagrees)


def rate_coverage(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Currencies of paid messages without a usable rate: no rate row with
    exactly that code ('no rate') or a zero rate ('zero rate'), with the
    number of distinct documents. Documents are first reduced to one row per
    currency, so the rate join sees only the distinct currencies."""
    per_currency = (
        docs.where(F.col("currency").isNotNull())
        .select("currency", "_id")
        .distinct()
        .groupBy("currency")
        .agg(F.count(F.lit(1)).alias("documents"))
    )
    r = rates.select(F.col("currency").alias("_rate_currency"), "rate")
    joined = per_currency.join(r, per_currency["currency"] == r["_rate_currency"], "left")
    reason = (
        F.when(F.col("_rate_currency").isNull(), F.lit("no rate"))
        .when(F.col("rate") == F.lit(0.0), F.lit("zero rate"))
    )
    return joined.select("currency", reason.alias("reason"), "documents").where(F.col("reason").isNotNull())


def revenue_by_currency(superchats: DataFrame, rates: DataFrame) -> DataFrame:
    """Per channel, month and currency as stated: paid messages, those
    without a usable rate (no rate row or a zero rate), and the yen total of the others,
    each message rounded to whole yen before the sum (0 when none is
    priced). ``superchats`` holds one row per paid message with ``period``.
    The rate table is joined by its checked size, like every yen
    conversion."""
    priced = with_yen(superchats.select("channelId", "period", "currency", "amount"), rates)
    return priced.groupBy("channelId", "period", "currency").agg(
        F.count(F.lit(1)).alias("superChats"),
        F.count_if(F.col("amountJPY").isNull() | (F.col("rate") == 0)).alias("unpriced"),
        F.coalesce(F.sum("amountJPY"), F.lit(0).cast("long")).alias("totalJPY"),
    )

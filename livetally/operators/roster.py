"""Roster, panel and cohort analysis over the channel table and the monthly
statistics.

The channel directory and the statistics tables are small next to the chat
facts: one row per channel, and one per channel and month. Every operator
here works on those tables, so the only large work behind them is computing
the statistics, and the roster is applied to the facts as a semi-join before
that (see ``restrict_to``), which shrinks the aggregation's shuffle to the
roster's channels. Per-group picks (first, last, top) are min/max
aggregates over ordering structs, combined map-side, never windows that
gather a group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livetally.constants import (
    COHORT_PERIOD,
    ENGLISH_GROUP_PREFIX,
    ENGLISH_NAMES,
    HIGHLIGHT_THRESHOLD,
    INACTIVE_GROUP,
    INDONESIAN_GROUP_PREFIX,
    MALE_GROUP_PREFIX,
    NO_GROUP,
    ROSTER_AFFILIATION,
)
from livetally.operators.metrics import CHAT_STATS_COLUMNS, SUPERCHAT_STATS_COLUMNS

CHANNEL_COLUMNS = [
    "channelId", "name", "englishName", "affiliation", "group", "subscriptionCount", "videoCount", "photo",
]

PANEL_COLUMNS = (
    CHANNEL_COLUMNS + ["period"] + CHAT_STATS_COLUMNS[2:] + SUPERCHAT_STATS_COLUMNS[2:] + ["sex", "language"]
)


def select_roster(channels: DataFrame, exclusions: DataFrame, affiliation: str = ROSTER_AFFILIATION) -> DataFrame:
    """Active channels of one affiliation, minus the excluded ids; a missing
    group is named 'No Group'."""
    kept = channels.where(
        (F.col("affiliation") == F.lit(affiliation)) & ~F.col("group").eqNullSafe(F.lit(INACTIVE_GROUP))
    )
    excluded = exclusions.select("channelId").distinct()
    return kept.join(excluded, "channelId", "left_anti").select(
        *[F.coalesce(F.col("group"), F.lit(NO_GROUP)).alias("group") if c == "group" else F.col(c)
          for c in CHANNEL_COLUMNS]
    )


def restrict_to(facts: DataFrame, roster: DataFrame) -> DataFrame:
    """Facts of the roster's channels only. A semi-join keeps each fact row
    at most once; the planner broadcasts the roster when its estimated size
    is under the broadcast limit and shuffles both sides otherwise."""
    return facts.join(roster.select("channelId"), "channelId", "left_semi")


def sex_label(group: str | Column = "group") -> Column:
    """'Male' for groups of the male branch, else 'Female'."""
    g = F.col(group) if isinstance(group, str) else group
    return F.when(g.startswith(MALE_GROUP_PREFIX), F.lit("Male")).otherwise(F.lit("Female"))


def language_label(group: str | Column = "group", english_name: str | Column = "englishName") -> Column:
    """'English', 'Indonesian' or 'Japanese' by group prefix, with a name exception."""
    g = F.col(group) if isinstance(group, str) else group
    name = F.col(english_name) if isinstance(english_name, str) else english_name
    return (
        F.when(g.startswith(ENGLISH_GROUP_PREFIX) | name.isin(*ENGLISH_NAMES), F.lit("English"))
        .when(g.startswith(INDONESIAN_GROUP_PREFIX), F.lit("Indonesian"))
        .otherwise(F.lit("Japanese"))
    )


def label_roster(roster: DataFrame) -> DataFrame:
    """Roster channels with their sex and language labels. A test on a null
    group is not true, so it falls to the next rule."""
    return roster.select(*CHANNEL_COLUMNS, sex_label().alias("sex"), language_label().alias("language"))


def channel_panel(roster: DataFrame, period_stats: DataFrame) -> DataFrame:
    """Each roster channel with each month of its joined statistics; a
    channel without statistics keeps one row with null month and values."""
    labelled = label_roster(roster)
    joined = labelled.join(period_stats, "channelId", "left")
    return joined.select(*PANEL_COLUMNS)


def _order_key(panel: DataFrame) -> Column:
    """Panel order: channel, then month ascending with a null month last."""
    return F.struct(F.col("channelId"), F.col("period").isNull(), F.col("period"))


def _first(column: str, order: Column) -> Column:
    """First non-null value in the order; rows with a null value carry a null
    ordering and are skipped."""
    return F.min_by(F.col(column), F.when(F.col(column).isNotNull(), order))


def _last(column: str, order: Column) -> Column:
    return F.max_by(F.col(column), F.when(F.col(column).isNotNull(), order))


def creator_rollup(panel: DataFrame) -> DataFrame:
    """One row per English name (a creator may own several channels): sums,
    means over non-null values, first and last values in panel order and
    chats per unique chatter."""
    order = _order_key(panel)
    zero = F.lit(0).cast("long")
    rolled = panel.groupBy("englishName").agg(
        _first("subscriptionCount", order).alias("subscriptionCount"),
        _first("videoCount", order).alias("videoCount"),
        F.coalesce(F.sum("chats"), zero).alias("chats"),
        F.avg("uniqueChatters").alias("uniqueChatters"),
        F.avg("bannedChatters").alias("bannedChatters"),
        F.coalesce(F.sum("deletedChats"), zero).alias("deletedChats"),
        F.coalesce(F.sum("superChats"), zero).alias("superChats"),
        F.avg("uniqueSuperChatters").alias("uniqueSuperChatters"),
        F.coalesce(F.sum("totalSC"), zero).alias("totalSC"),
        _last("averageSC", order).alias("averageSC"),
        *[_first(c, order).alias(c) for c in ("affiliation", "group", "name", "sex", "language", "photo")],
    )
    per_user = F.when(
        F.col("uniqueChatters").isNotNull() & (F.col("uniqueChatters") != F.lit(0.0)),
        F.col("chats") / F.col("uniqueChatters"),
    )
    return rolled.withColumn("chatCountPerUser", per_user)


def top_creator_per_group(rollup: DataFrame) -> DataFrame:
    """The creator with the most unique chatters in each group; ties go to
    the smallest name and a null count only wins when all are null."""
    best = rollup.groupBy("group").agg(
        F.min(
            F.struct(
                F.col("uniqueChatters").isNull().alias("missing"),
                (-F.col("uniqueChatters")).alias("negated"),
                F.col("englishName").alias("englishName"),
                F.col("uniqueChatters").alias("uniqueChatters"),
            )
        ).alias("best")
    )
    return best.select("group", "best.englishName", "best.uniqueChatters")


def month_of(panel: DataFrame, period: str = COHORT_PERIOD) -> DataFrame:
    """Panel rows of one month."""
    return panel.where(F.col("period") == F.lit(period))


def split_cohorts(panel: DataFrame, period: str = COHORT_PERIOD) -> DataFrame:
    """Rows of one month by language cohort: 'English' or 'Indonesia' when the
    group contains the word, 'Japanese' when it contains neither; a group
    with both words is in both cohorts."""
    g = F.col("group")
    english, indonesia = g.contains("English"), g.contains("Indonesia")
    cohorts = F.array_compact(
        F.array(
            F.when(english, F.lit("English")),
            F.when(indonesia, F.lit("Indonesia")),
            F.when(~english & ~indonesia, F.lit("Japanese")),
        )
    )
    return month_of(panel, period).select(
        F.explode(cohorts).alias("cohort"), "channelId", "englishName", "group", "subscriptionCount",
        "uniqueChatters",
    )


def quadratic_trend(points: DataFrame, group: str, x: str, y: str, out: str = "fitted") -> DataFrame:
    """Per group, the ordinary least-squares fit y = b0 + b1*x + b2*x^2 and
    its value at each row's x; null for a group with fewer than three
    distinct x values.

    x is standardised per group before the power sums are taken, so the
    normal equations stay well conditioned even when x^4 would overflow a
    64-bit integer. The sums are plain aggregates, combined map-side; the
    3x3 system is solved by Cramer's rule in column expressions.
    """
    scale = points.groupBy(group).agg(
        F.avg(F.col(x).cast("double")).alias("_mx"),
        F.stddev_pop(F.col(x).cast("double")).alias("_sx"),
        F.count_distinct(x).alias("_xs"),
    )
    z = (F.col(x).cast("double") - F.col("_mx")) / F.col("_sx")
    scaled = points.join(scale, group).withColumn("_z", F.when(F.col("_xs") >= 3, z))
    yd = F.col(y).cast("double")
    zc = F.col("_z")
    sums = scaled.groupBy(group).agg(
        F.count(zc).cast("double").alias("s0"),
        F.sum(zc).alias("s1"),
        F.sum(zc * zc).alias("s2"),
        F.sum(zc * zc * zc).alias("s3"),
        F.sum(zc * zc * zc * zc).alias("s4"),
        F.sum(F.when(zc.isNotNull(), yd)).alias("t0"),
        F.sum(zc * yd).alias("t1"),
        F.sum(zc * zc * yd).alias("t2"),
    )
    s0, s1, s2, s3, s4 = (F.col(f"s{i}") for i in range(5))
    t0, t1, t2 = (F.col(f"t{i}") for i in range(3))

    def det3(a, b, c, d, e, f, g, h, i):
        return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)

    d = det3(s0, s1, s2, s1, s2, s3, s2, s3, s4)
    coefficients = sums.select(
        group,
        F.try_divide(det3(t0, s1, s2, t1, s2, s3, t2, s3, s4), d).alias("_b0"),
        F.try_divide(det3(s0, t0, s2, s1, t1, s3, s2, t2, s4), d).alias("_b1"),
        F.try_divide(det3(s0, s1, t0, s1, s2, t1, s2, s3, t2), d).alias("_b2"),
    )
    fitted = F.col("_b0") + F.col("_b1") * zc + F.col("_b2") * zc * zc
    return (
        scaled.join(coefficients, group)
        .withColumn(out, fitted)
        .drop("_mx", "_sx", "_xs", "_z", "_b0", "_b1", "_b2")
    )


def cohort_trends(cohorts: DataFrame) -> DataFrame:
    """Per cohort, the quadratic trend of unique chatters against subscriber
    count, as the fitted value of each channel."""
    points = cohorts.select("cohort", "channelId", "subscriptionCount", "uniqueChatters")
    return quadratic_trend(points, "cohort", "subscriptionCount", "uniqueChatters").select(
        "cohort", "channelId", "subscriptionCount", "uniqueChatters", "fitted"
    )


def population_highlights(
    panel: DataFrame, period: str = COHORT_PERIOD, threshold: int = HIGHLIGHT_THRESHOLD
) -> DataFrame:
    """Channels of one month with more unique chatters than the threshold,
    labelled with their subscriber count."""
    return month_of(panel, period).where(F.col("uniqueChatters") > F.lit(threshold)).select(
        "channelId",
        "englishName",
        "subscriptionCount",
        "uniqueChatters",
        F.concat(F.col("subscriptionCount").cast("string"), F.lit(" Subs")).alias("label"),
    )


def quicklook_preview(chat_stats: DataFrame, rows: int = 20) -> DataFrame:
    """The first rows of the statistics in month and channel order, ranked.
    The limit is planned as a top-k per task, so only ``rows`` rows per task
    reach the final ranking."""
    head = chat_stats.orderBy("period", "channelId").limit(rows)
    rank = F.row_number().over(Window.orderBy("period", "channelId")).cast("int")
    return head.select(rank.alias("rank"), *CHAT_STATS_COLUMNS)

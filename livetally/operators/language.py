"""What the text of chats says about a channel's audience: the scripts that
its viewers write in and the phrases that set its chat apart."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from livetally.session import cut_lineage

# Scripts in the order in which a text is tested for them, with their code points.
SCRIPTS = {
    "kana": r"[\x{3041}-\x{3096}\x{30A1}-\x{30FA}\x{FF66}-\x{FF9D}]",
    "hangul": r"[\x{AC00}-\x{D7A3}]",
    "han": r"[\x{4E00}-\x{9FFF}]",
    "thai": r"[\x{0E01}-\x{0E5B}]",
    "arabic": r"[\x{0600}-\x{06FF}]",
    "cyrillic": r"[\x{0400}-\x{04FF}]",
    "latin": r"[A-Za-z\x{00C0}-\x{024F}\x{1E00}-\x{1EFF}]",
}
NO_SCRIPT = "none"
CATCHPHRASES = 20


def script_of(text: str) -> Column:
    """The first script of `SCRIPTS` that a text column has a character of, else 'none'."""
    found = [F.when(F.col(text).rlike(pattern), F.lit(name)) for name, pattern in SCRIPTS.items()]
    return F.coalesce(*found, F.lit(NO_SCRIPT))


def audience_languages(chats: DataFrame) -> DataFrame:
    """Chatters and their chats per channel, month and script of the viewer.

    ``chats`` holds one row per chat with channelId, period, authorChannelId and
    script. A viewer's script is the most frequent one of all their chats
    anywhere, 'none' left out; ties go to the earlier script. Chats are first counted per
    viewer, channel and month, so a viewer's rows that meet in one task are no more than that.
    """
    written = [F.count_if(F.col("script") == name).alias(name) for name in SCRIPTS]
    visits = chats.groupBy("authorChannelId", "channelId", "period").agg(F.count(F.lit(1)).alias("chats"), *written)
    everywhere = Window.partitionBy("authorChannelId")
    totals = [
        F.struct(F.sum(name).over(everywhere).alias("n"), F.lit(-place).alias("order"), F.lit(name).alias("script"))
        for place, name in enumerate(SCRIPTS)
    ]
    most = visits.select("channelId", "period", "chats", F.array_max(F.array(*totals)).alias("most"))
    script = F.when(F.col("most.n") > 0, F.col("most.script")).otherwise(F.lit(NO_SCRIPT))
    return most.groupBy("channelId", "period", script.alias("script")).agg(
        F.count(F.lit(1)).alias("chatters"), F.sum("chats").alias("chats")
    )


def phrases_of(text: str) -> Column:
    """The distinct pieces of a text between white space, A-Z in lower case."""
    folded = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.array_distinct(F.filter(F.split(folded, r"\p{IsWhite_Space}+"), lambda piece: piece != ""))


def channel_catchphrases(chats: DataFrame, count: int = CATCHPHRASES) -> DataFrame:
    """The ``count`` phrases that most set each channel's chat apart from all others.

    ``chats`` holds channelId, authorChannelId and body, copies allowed. A phrase counts
    once per chatter and channel, so one who repeats it has no more weight. Phrases that are
    more common in the channel than elsewhere are ranked by their log-likelihood ratio
    (keyness), ties by the phrase. Returns channelId, rank, phrase, chatters, otherChatters
    (summed over the other channels) and keyness.
    """
    used = chats.select("channelId", "authorChannelId", F.explode(phrases_of("body")).alias("phrase")).distinct()
    # Stored once, as the sums per phrase, per channel and over all are taken from it.
    phrases = cut_lineage(used.groupBy("channelId", "phrase").agg(F.count(F.lit(1)).alias("chatters")))
    everywhere = Window.partitionBy("phrase")
    channels = phrases.groupBy("channelId").agg(F.sum("chatters").alias("c"))
    total = phrases.agg(F.sum("chatters")).scalar()
    counted = (
        phrases.withColumn("otherChatters", F.sum("chatters").over(everywhere) - F.col("chatters"))
        .join(channels, "channelId")
        .withColumn("d", total - F.col("c"))
    )
    a, b, c, d = (F.col(name).cast("double") for name in ("chatters", "otherChatters", "c", "d"))
    share = (a + b) / (c + d)
    elsewhere = F.when(b > 0, b * F.ln(b / (d * share))).otherwise(F.lit(0.0))
    keyness = 2 * (a * F.ln(a / (c * share)) + elsewhere)
    best = Window.partitionBy("channelId").orderBy(F.desc("keyness"), "phrase")
    return (
        counted.where(a * d > b * c)
        .withColumn("keyness", keyness)
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= count)
        .select("channelId", "rank", "phrase", "chatters", "otherChatters", "keyness")
    )

"""How many viewers a pseudonymous chat table gives away to someone who has
watched the public chat replay."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PRECISIONS = ("millisecond", "second", "minute", "hour", "day")  # from fine to coarse
SEEN = ["videoId", "channelId", "isMember", "bodyLength"]  # what a replay shows besides the time


def reidentification_risk(chats: DataFrame) -> DataFrame:
    """Exposed chats and chatters per month and precision of the timestamps.

    ``chats`` holds one row per published chat: timestamp, period, authorChannelId (real or
    pseudonym), videoId, channelId, isMember and bodyLength. A chat is exposed when
    all chats that look like it, with the timestamp cut to the precision, have one author.

    Chats that look alike at some precision also do at every coarser one. So the chats are
    shuffled and sorted once, by what is seen of them on a day, and every precision
    compares neighbours in that order.
    """
    rows = chats.select("period", "authorChannelId", "timestamp", *SEEN, F.date_trunc("day", "timestamp").alias("day")).repartition("day", *SEEN)
    rows = rows.withColumns({precision: F.date_trunc(precision, "timestamp") for precision in PRECISIONS[:-1]})
    for k, precision in enumerate(PRECISIONS):  # from fine to coarse, which keeps the order of the first sort
        alike = Window.partitionBy(*SEEN, *reversed(PRECISIONS[k:]))
        one_author = F.min("authorChannelId").over(alike) == F.max("authorChannelId").over(alike)
        rows = rows.withColumn(f"{precision}Exposed", one_author)
    authors = rows.groupBy("period", "authorChannelId").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(f"{precision}Exposed").alias(precision) for precision in PRECISIONS]
    )
    named = F.col("authorChannelId").isNotNull()
    levels = [
        F.struct(
            F.lit(precision).alias("precision"),
            F.sum(precision).alias("exposedChats"),
            F.count_if(named & (F.col(precision) > 0)).alias("exposedChatters"),
        )
        for precision in PRECISIONS
    ]
    months = authors.groupBy("period").agg(F.sum("n").alias("chats"), F.count(F.lit(1)).alias("chatters"), F.array(*levels).alias("levels"))
    return months.select("period", "chats", "chatters", F.inline("levels")).select(
        "period", "precision", "chats", "exposedChats", "chatters", "exposedChatters"
    )

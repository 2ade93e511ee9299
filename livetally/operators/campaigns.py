"""Spam campaigns: groups of nearly equal long chat texts across live streams.

Two texts are similar when their sets of character runs have at least 4/5 of
their union in common. Sorted by one common order, such sets share one of
their first runs (a fifth of each set and one more), so only texts that share
such a prefix run are compared, and no similar pair is missed. The order puts
runs that few texts hold first, which keeps these groups small.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.session import cut_lineage

# The characters of the Unicode property White_Space.
WHITE_SPACE = r"[\x{9}-\x{D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
RUN_LENGTH = 5
LEAST_LENGTH = 20
LEAST_VIDEOS = 3
COMMON_RUN = 1000  # runs that so many texts hold are sorted by their number, behind all others
PART_TEXTS = 2048  # most texts of one run that are compared in one step
BUCKETS = 256


def bare_text(body: str | Column) -> Column:
    """A text without white space and with A-Z in lower case."""
    text = F.regexp_replace(F.col(body) if isinstance(body, str) else body, WHITE_SPACE, "")
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _prefix_runs(texts: DataFrame) -> DataFrame:
    """The first character runs of each text in the common order: (run, text)."""
    places = F.sequence(F.lit(1), F.length("text") - (RUN_LENGTH - 1))
    every = F.array_distinct(F.transform(places, lambda k: F.substring(F.col("text"), k, F.lit(RUN_LENGTH))))
    runs = texts.select("text", F.explode(every).alias("run"))
    common = runs.groupBy("run").agg(F.count(F.lit(1)).alias("texts")).where(F.col("texts") >= COMMON_RUN)
    order = F.struct(F.coalesce("texts", F.lit(0).cast("long")), F.xxhash64("run"), "run")
    ordered = runs.join(common, "run", "left").groupBy("text").agg(F.array_sort(F.collect_list(order)).alias("runs"))
    prefix = F.expr("size(runs) - (4 * size(runs) + 4) div 5 + 1").cast("int")
    return ordered.select("text", F.explode(F.slice("runs", F.lit(1), prefix)).alias("first")).select("first.run", "text")


def _links(texts: list[str]) -> list[tuple[str, str]]:
    """Pairs of similar texts that connect every text to all it is similar to, directly or through others."""
    names: dict[str, int] = {}
    codes = [
        np.array(sorted({names.setdefault(text[k : k + RUN_LENGTH], len(names)) for k in range(len(text) - RUN_LENGTH + 1)}))
        for text in texts
    ]
    sizes = np.array([len(code) for code in codes])
    runs = np.concatenate(codes)
    order = np.argsort(runs, kind="stable")
    holders = np.repeat(np.arange(len(texts)), sizes)[order]
    first = np.searchsorted(runs[order], np.arange(len(names) + 1))
    group, links = np.arange(len(texts)), []
    for place, code in enumerate(codes):
        shared = np.bincount(np.concatenate([holders[first[c] : first[c + 1]] for c in code]), minlength=len(texts))[:place]
        # shared / union >= 4/5, with union = both sizes less what is shared
        joined = np.unique(group[:place][9 * shared >= 4 * (sizes[:place] + sizes[place])])
        links += [(texts[place], texts[other]) for other in joined]
        if len(joined):
            group[place] = joined[0]
            group[:place][np.isin(group[:place], joined)] = joined[0]
    return links


def similar_texts(texts: DataFrame, part_texts: int = PART_TEXTS) -> DataFrame:
    """Links (one, other) that connect all similar texts, directly or through others.

    ``texts`` holds each text once, of five or more characters. A run that very
    many texts share is dealt out to a task for every two parts of its texts. A task
    returns at most one link for each text and group it joins, never all pairs.
    """
    prefixes = _prefix_runs(texts)
    shared = prefixes.groupBy("run").agg(F.ceil(F.count(F.lit(1)) / part_texts).cast("int").alias("parts"), F.count(F.lit(1)).alias("n"))
    dealt = (
        prefixes.join(shared.where(F.col("n") > 1), "run")
        .withColumn("own", F.pmod(F.xxhash64("text"), F.col("parts")))
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("run", "text", F.least("own", "part").alias("low"), F.greatest("own", "part").alias("high"))
        .withColumn("bucket", F.pmod(F.xxhash64("run"), F.lit(BUCKETS)))
    )

    def compare(bucket: pd.DataFrame) -> pd.DataFrame:
        found = set()
        for _, texts_of_run in bucket.groupby("run")["text"]:
            found.update(_links(texts_of_run.tolist()))
        return pd.DataFrame(sorted(found), columns=["one", "other"])

    return dealt.groupBy("bucket", "low", "high").applyInPandas(compare, "one string, other string").distinct()


def linked_groups(links: DataFrame) -> DataFrame:
    """The smallest member of each linked node's group, as (node, group).

    Every node takes the smallest name among its neighbours' groups, then that
    group's own, so the way to the smallest halves with each round.
    """
    edges = cut_lineage(links.unionByName(links.select(F.col("other").alias("one"), F.col("one").alias("other"))).distinct())
    groups = cut_lineage(edges.groupBy(F.col("one").alias("node")).agg(F.least(F.min("other"), F.first("one")).alias("group")))
    while True:
        of = lambda name: groups.select(F.col("node").alias(name), F.col("group").alias(f"{name}Group"))
        near = edges.join(of("other"), "other").groupBy(F.col("one").alias("node")).agg(F.min("otherGroup").alias("near"))
        nearer = groups.join(near, "node").select("node", "group", F.least("group", "near").alias("next"))
        moved = nearer.join(of("next"), "next", "left").select("node", F.least("next", F.coalesce("nextGroup", "next")).alias("group"), (F.col("next") < F.col("group")).alias("moved"))
        moved = cut_lineage(moved)
        groups = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return groups


def spam_campaigns(chats: DataFrame, least_length: int = LEAST_LENGTH, least_videos: int = LEAST_VIDEOS) -> DataFrame:
    """Groups of similar long texts posted in at least ``least_videos`` videos.

    ``chats`` holds conformed chats, one row per chat. White space and the case
    of A-Z don't count. Texts linked through a chain of similar ones are one
    campaign, named by its smallest text. Returns campaign, texts, chats, authors,
    videos, firstSeen and lastSeen.
    """
    long = chats.select(bare_text("body").alias("text"), "authorChannelId", "videoId", "timestamp").where(F.length("text") >= least_length)
    posts = cut_lineage(
        long.groupBy("text", "authorChannelId", "videoId").agg(
            F.count(F.lit(1)).alias("chats"), F.min("timestamp").alias("firstSeen"), F.max("timestamp").alias("lastSeen")
        )
    )
    groups = linked_groups(similar_texts(posts.select("text").distinct()))
    named = posts.join(groups.withColumnRenamed("node", "text"), "text", "left").withColumn("campaign", F.coalesce("group", "text"))
    return (
        named.groupBy("campaign")
        .agg(
            F.count_distinct("text").alias("texts"),
            F.sum("chats").alias("chats"),
            F.count_distinct("authorChannelId").alias("authors"),
            F.count_distinct("videoId").alias("videos"),
            F.min("firstSeen").alias("firstSeen"),
            F.max("lastSeen").alias("lastSeen"),
        )
        .where(F.col("videos") >= least_videos)
    )

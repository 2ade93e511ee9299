"""Finding the time spans in which the collector lost membership labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from livetally.session import cut_lineage

SPAN_CHATS = 200
FEWEST_LABELS = 10
BLOCK_CHATS = 1_000_000
ROW_BITS = 33  # the row part of monotonically_increasing_id


def _numbered(chats: DataFrame) -> DataFrame:
    """Each chat's timestamp and label with its place in time order over the whole table, from 0.

    The sort spreads over ranges of equal size, also where many chats share a timestamp; only
    the ranges' sizes are summed up in one task.
    """
    order = ["timestamp", "_id"]
    ranged = chats.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = cut_lineage(ranged.select("timestamp", "labelled", F.monotonically_increasing_id().alias("row")))
    placed = rows.withColumn("part", F.shiftright("row", ROW_BITS))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = placed.groupBy("part").agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select("part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    in_part = F.col("row") - F.shiftleft("part", ROW_BITS)
    return placed.join(starts, "part").select("timestamp", "labelled", (F.col("start") + in_part).alias("place"))


def _islands(rows: DataFrame, block: list[str]) -> DataFrame:
    """Runs of spans (first to last place) that share a chat with the span before them, joined."""
    order = Window.partitionBy(*block).orderBy("first") if block else Window.orderBy("first")
    apart = F.coalesce(F.col("first") > F.lag("last").over(order), F.lit(True)).cast("int")
    return (
        rows.withColumn("apart", apart)
        .withColumn("island", F.sum("apart").over(order))
        .groupBy(*block, "island")
        .agg(
            F.min("first").alias("first"), F.max("last").alias("last"), F.min("start").alias("start"),
            F.max("end").alias("end"), F.min("before").alias("before"), F.max("through").alias("through"),
        )
    )


def find_label_outages(
    chats: DataFrame, span: int = SPAN_CHATS, fewest: int = FEWEST_LABELS, block_chats: int = BLOCK_CHATS
) -> DataFrame:
    """Time spans in which chats arrived almost without membership labels.

    ``chats`` holds one row per document with _id, timestamp and the label as collected
    (membership). An outage is made of all runs of ``span`` consecutive chats, over all
    channels, with fewer than ``fewest`` labels that share chats with each other. Returns
    outageStart, outageEnd, chats and labelledChats.

    Chats are numbered in time order and cut into blocks, each with the first chats of
    the next one. Outages are put together within blocks; only those that reach over a block's
    end, at most two of each block, are put together in one task.
    """
    if block_chats < span:
        raise ValueError("a block must hold at least one span of chats")
    labelled = F.col("membership").isNotNull().cast("long").alias("labelled")
    numbered = _numbered(chats.select("_id", "timestamp", labelled))
    own = F.floor(F.col("place") / block_chats)
    reach = F.floor((F.col("place") - (span - 1)) / block_chats)
    seen = numbered.withColumn("own", own).withColumn("block", F.explode(F.array_distinct(F.array(own, F.greatest(reach, F.lit(0))))))
    order = Window.partitionBy("block").orderBy("place")
    ahead = order.rowsBetween(0, span - 1)
    gaps = (
        seen.select(
            "own", "block", F.col("place").alias("first"), (F.col("place") + span - 1).alias("last"), F.col("timestamp").alias("start"),
            F.max("timestamp").over(ahead).alias("end"), F.count(F.lit(1)).over(ahead).alias("size"), F.sum("labelled").over(ahead).alias("within"),
            (F.sum("labelled").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("labelled")).alias("before"),
        )
        .where((F.col("own") == F.col("block")) & (F.col("size") == span) & (F.col("within") < fewest))
        .withColumn("through", F.col("before") + F.col("within"))
    )
    blocks = numbered.groupBy(own.alias("block")).agg(F.sum("labelled").alias("labels"))
    earlier = F.coalesce(F.sum("labels").over(Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    found = cut_lineage(
        _islands(gaps, ["block"])
        .join(blocks.select("block", earlier.alias("earlier")), "block")
        .withColumn("before", F.col("before") + F.col("earlier"))
        .withColumn("through", F.col("through") + F.col("earlier"))
        .select("block", "first", "last", "start", "end", "before", "through")
    )
    begins = F.col("first") < F.col("block") * block_chats + span
    goes_on = F.col("last") >= (F.col("block") + 1) * block_chats
    joined = _islands(found.where(begins | goes_on), [])
    return found.where(~(begins | goes_on)).unionByName(joined, allowMissingColumns=True).select(
        F.col("start").alias("outageStart"),
        F.col("end").alias("outageEnd"),
        (F.col("last") - F.col("first") + 1).alias("chats"),
        (F.col("through") - F.col("before")).alias("labelledChats"),
    )

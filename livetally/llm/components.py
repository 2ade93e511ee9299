"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.tables import join_group, store


def _pull(edges: DataFrame) -> DataFrame:
    """Tie every node's larger neighbours to the smallest node among it and all its neighbours."""
    both = edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = join_group(both, "a", "b", F.min("b").alias("least")).filter("b > a")
    return least.select(F.col("b").alias("a"), F.least("least", "a").alias("b"))


def _fold(edges: DataFrame) -> DataFrame:
    """Tie every node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = join_group(down, "a", "b", F.min("b").alias("least"))
    tied = F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))
    return least.select(F.inline(tied)).filter("a > b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    ``edges`` has the long columns a and b, in either direction, with repeats and
    loops allowed; nodes without a link to another one are left out. Rounds of
    pulling and folding shorten all paths until every component is a star around
    its smallest node. Every round groups with partial minima and deals a hub's links
    out to many tasks.
    """
    current = store(edges.filter("a <> b").select("a", "b").distinct(), "links")
    before = None
    while True:
        current = store(_fold(_pull(current)), "links")
        after = current.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("b", "a"))).first()
        if after == before:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after

"""Near-duplicate documents by SimHash fingerprints and a binary trie self-join.

Fingerprints that differ in at most ``distance`` bits agree in at least one of
``distance + 1`` equal blocks of bits. So every fingerprint enters one trie for
each block, with that block's bits first, and Spark deals out the subtrees. Within a
subtree, pairs of nodes are walked down together: they must agree on the leading
block, differing bits add up after it, and a pair ends where they exceed the budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.llm.components import connected_components
from livetally.llm.tables import number_rows, store

SHINGLE_WORDS = 3
DISTANCE = 3
SEED = 42
BITS = 64
STEP = 4  # bits that a walk goes down at once
SUBTREE_ROWS = 2048
FRONTIER_PAIRS = 1 << 21

BIT_COUNTS = np.array([bin(n).count("1") for n in range(1 << STEP)], dtype=np.int8)


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text: bit by bit, what over half of its word shingles' hashes have."""
    import xxhash

    digest = xxhash.xxh64_intdigest
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    if len(words) < shingle_words:
        return digest(b" ".join(words), SEED)
    count = len(words) - shingle_words + 1
    ones = np.zeros(BITS, dtype=np.int64)
    for low in range(0, count, 1 << 15):
        part = words[low : low + (1 << 15) + shingle_words - 1]
        shingles = zip(*(part[k:] for k in range(shingle_words)), strict=False)
        hashes = np.array([digest(b" ".join(shingle), SEED) for shingle in shingles], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8)).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id and fingerprint (long, its 64 bits) of every row. A text without words has 0."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint_text(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(hashed, "doc_id long, fingerprint long")


def near_pairs(values: np.ndarray, distance: int, agree: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in sorted distinct fingerprints that agree on the first
    ``agree`` bits and differ in at most ``distance`` of the rest, in blocks."""
    depths = list(range(agree, BITS + 1, STEP))
    starts = [np.flatnonzero(np.r_[True, np.diff(values >> np.uint64(BITS - d)) != 0]) for d in depths]
    ends = [np.r_[s[1:], len(values)] for s in starts]
    digit = [((values[s] >> np.uint64(BITS - d)) & np.uint64((1 << STEP) - 1)).astype(np.int8) for s, d in zip(starts, depths, strict=True)]
    roots = np.flatnonzero(ends[0] - starts[0] > 1)
    waiting = [(0, roots, roots, np.zeros(len(roots), dtype=np.int8))]
    while waiting:
        level, left, right, spent = waiting.pop()
        if level == len(depths) - 1:
            yield left, right
            continue
        first = np.searchsorted(starts[level + 1], starts[level])
        children = np.r_[first[1:], len(starts[level + 1])] - first
        wide = children[right]
        pairs = children[left] * wide
        total = int(pairs.sum())
        if total > FRONTIER_PAIRS and len(left) > 1:
            half = len(left) // 2
            waiting += [(level, left[:half], right[:half], spent[:half]), (level, left[half:], right[half:], spent[half:])]
            continue
        pair = np.repeat(np.arange(len(left)), pairs)
        nth = np.arange(total) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        below_left = first[left[pair]] + nth // wide[pair]
        below_right = first[right[pair]] + nth % wide[pair]
        spent = spent[pair] + BIT_COUNTS[digit[level + 1][below_left] ^ digit[level + 1][below_right]]
        single = ends[level + 1] - starts[level + 1] == 1
        kept = (spent <= distance) & ((below_left < below_right) | (below_left == below_right) & ~single[below_left])
        if kept.any():
            waiting.append((level + 1, below_left[kept], below_right[kept], spent[kept]))


def _group(values: np.ndarray, distance: int, agree: int) -> np.ndarray:
    """For each fingerprint, the position of the first one that it is linked with."""
    label = np.arange(len(values))
    for left, right in near_pairs(values, distance, agree):
        while True:
            low = np.minimum(label[left], label[right])
            apart = label[left] != label[right]
            if not apart.any():
                break
            left, right, low = left[apart], right[apart], low[apart]
            np.minimum.at(label, label[left], low)
            np.minimum.at(label, label[right], low)
            while (jumped := label[label]).tobytes() != label.tobytes():
                label = jumped
    return label


def _turned(block: Column, width: int) -> Column:
    """The fingerprint with the given block of bits in front."""
    by = block * width
    turned = F.call_function("shiftleft", "fingerprint", by).bitwiseOR(F.call_function("shiftrightunsigned", "fingerprint", BITS - by))
    return F.when(block == 0, F.col("fingerprint")).otherwise(turned)


def fingerprint_links(distinct: DataFrame, distance: int = DISTANCE, subtree_rows: int = SUBTREE_ROWS) -> DataFrame:
    """Links (a, b) that join all fingerprints within ``distance`` bits of each other.

    ``distinct`` has every fingerprint once. A task gets a subtree of about
    ``subtree_rows`` fingerprints; one that holds more is cut into parts, and a task
    takes each two parts. A task returns one link for each fingerprint that has any,
    to the first of its group: enough to connect what is near, never all pairs.
    """
    width = BITS // (distance + 1) // STEP * STEP
    if not width:
        raise ValueError(f"distance must be below {BITS // STEP}")
    rows = distinct.count()
    depth = min(width, max(0, (2 * rows // subtree_rows).bit_length()))
    turned = distinct.select(F.explode(F.sequence(F.lit(0), F.lit(distance))).alias("block"), "fingerprint").withColumn(
        "turned", _turned(F.col("block"), width)
    )
    prefix = F.shiftrightunsigned("turned", BITS - depth) if depth else F.lit(0).cast("long")
    members = turned.withColumn("prefix", prefix)
    sizes = members.groupBy("block", "prefix").agg(F.ceil(F.count("*") / subtree_rows).cast("int").alias("parts"))
    own = F.pmod(F.hash("fingerprint"), F.col("parts"))
    dealt = (
        members.join(sizes.filter("parts > 1"), ["block", "prefix"], "left")
        .withColumn("parts", F.coalesce("parts", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("block", "prefix", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint", "turned")
    )

    def link(group: pd.DataFrame) -> pd.DataFrame:
        values = group["turned"].to_numpy().view(np.uint64)
        order = np.argsort(values)
        names = group["fingerprint"].to_numpy()[order]
        label = _group(values[order], distance, width)
        moved = np.flatnonzero(label != np.arange(len(label)))
        return pd.DataFrame({"a": names[moved], "b": names[label[moved]]})

    return dealt.groupBy("block", "prefix", "low", "high").applyInPandas(link, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. Returns for every
    row doc_id, fingerprint (long) and component_id, the smallest doc_id of its group
    (null if the group has none). Texts without words all have fingerprint 0. Equal
    fingerprints are joined once, whatever the number of their documents. An empty
    table stays empty.
    """
    marked = store(fingerprints(docs, shingle_words), "fingerprints")
    distinct = store(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct")
    joined = connected_components(fingerprint_links(distinct.select("fingerprint"), distance))
    member = distinct.join(joined.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    least = member.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = member.join(least, "component").select("fingerprint", "component_id")
    return marked.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE) -> DataFrame:
    """One row of every group of near-equal texts: all columns of ``docs``, without the other rows."""
    rows = store(number_rows(docs), "documents")
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "doc.text"), shingle_words, distance)
    copies = store(groups.filter("doc_id <> component_id").select(F.col("doc_id").alias("row")), "copies")
    return rows.join(copies, "row", "left_anti").select("doc.*")

"""Benchmark passages inside training documents, found by winnowing.

Of the hashes of all ``GRAM`` consecutive words, the smallest in each sliding window is
kept as a fingerprint, so two texts that share ``span`` words always share a
fingerprint. Spark joins the fingerprints of documents and benchmark items, and
the words around each match are compared to extend it both ways.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.llm.tables import number_rows, store
from livetally.llm.words import Words, gram_hashes, sliding, text_groups, words_of

SPAN_WORDS = 10
GRAM = 5
MAP_BITS = 26  # of the map that tells which fingerprints the benchmark may have: 8 MB at any size

PRINT_TYPE = pa.struct(
    [
        ("key", pa.int64()),
        ("gram", pa.string()),
        ("before", pa.list_(pa.string())),
        ("after", pa.list_(pa.string())),
        ("at", pa.list_(pa.int32())),
    ]
)
PRINT_DDL = "struct<key: long, gram: string, before: array<string>, after: array<string>, at: array<int>>"


def winnow(grams: np.ndarray, window: int) -> np.ndarray:
    """Positions whose hash is the smallest of a window of neighbours, ties included."""
    outside = np.full(window - 1, np.iinfo(np.uint64).max, dtype=np.uint64)
    least = sliding(np.r_[outside, grams, outside], window, np.minimum)
    return np.flatnonzero((grams == sliding(least, window, np.maximum)) & (grams != np.iinfo(np.uint64).max))


def _prints(words: Words, positions: np.ndarray, grams: np.ndarray, size: int, margin: int) -> dict[int, dict]:
    """By text, fingerprints with the words around them; equal ones share an entry."""
    found: dict[int, dict] = defaultdict(lambda: defaultdict(list))
    for at in positions.tolist():
        text = int(words.text[at])
        low, high = int(words.first[text]), int(words.first[text + 1])
        before = words.list(max(low, at - margin), at)[::-1]
        after = words.list(at + size, min(high, at + size + margin))
        key = (int(grams[at]), " ".join(words.list(at, at + size)), tuple(before), tuple(after))
        found[text][key].append(at - low)
    return found


def _fingerprinted(table: DataFrame, key: str, span: int, short: list[int], wanted, whole: bool) -> DataFrame:
    """Number of words and fingerprints of each row's text.

    ``wanted`` is a broadcast bit map of the fingerprints to keep, or None for all.
    ``short`` has the lengths of items below ``span`` words, each of which is a
    fingerprint as a whole; ``whole`` says that the table has these items themselves.
    """
    margin = span - GRAM

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = None if wanted is None else np.frombuffer(wanted.value, dtype=np.uint8)

        def known(grams: np.ndarray) -> np.ndarray:
            if bits is None:
                return np.ones(len(grams), dtype=bool)
            slot = grams >> np.uint64(63 - MAP_BITS)
            return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1

        for batch in batches:
            for low, texts in text_groups(batch.column(1)):
                words = words_of(texts)
                counts = np.diff(words.first)
                found: dict[int, dict] = defaultdict(dict)
                grams = gram_hashes(words, GRAM)
                chosen = winnow(grams, span - GRAM + 1)
                chosen = chosen[counts[words.text[chosen]] >= span]
                sizes = [(GRAM, margin, chosen, grams)]
                for size in short:
                    grams = gram_hashes(words, size)
                    usable = grams != np.iinfo(np.uint64).max
                    if whole:
                        usable &= counts[words.text] == size
                    # Told apart from the fingerprints of longer texts by their key.
                    sizes.append((size, 0, np.flatnonzero(usable), grams ^ np.uint64(1 + size)))
                for size, around, positions, grams in sizes:
                    for text, prints in _prints(words, positions[known(grams[positions])], grams, size, around).items():
                        found[text] |= prints
                prints = [
                    [{"key": k[0], "gram": k[1], "before": k[2], "after": k[3], "at": at} for k, at in found[t].items()] if t in found else []
                    for t in range(len(texts))
                ]
                yield pa.record_batch(
                    [batch.column(0).slice(low, len(texts)), pa.array(counts, pa.int64()), pa.array(prints, pa.list_(PRINT_TYPE))],
                    names=[key, "n_words", "prints"],
                )

    columns = table.select(F.col(key).cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(scan, f"{key} long, n_words long, prints array<{PRINT_DDL}>")


def _bit_map(keys: DataFrame) -> bytes:
    """One bit for each slot that a fingerprint falls into, of 2**MAP_BITS."""
    slot = F.shiftrightunsigned("key", 63 - MAP_BITS)
    words = keys.groupBy(F.shiftright(slot, 5).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(31).cast("int"))).alias("bits")
    )
    filled = np.zeros(1 << (MAP_BITS - 5), dtype="<u4")
    found = words.toPandas()
    filled[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64).astype("<u4")
    return filled.tobytes()


def _alike(left: Column, right: Column, most: int) -> Column:
    """How many words two lists have in common from their start."""
    total = F.lit(0)
    for count in range(1, most + 1):
        equal = (F.size(left) >= count) & (F.size(right) >= count) & (F.slice(left, 1, count) == F.slice(right, 1, count))
        total = total + equal.cast("int")
    return total


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """Which words of each document stand in a benchmark item too.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are
    ignored. Shared are ``span`` consecutive words, or all words of an item that has
    fewer. Words are compared lower-cased, without the characters between them.

    Returns for every row of ``docs``: doc_id, n_words, spans (array of structs from, to: word
    numbers from 0, end exclusive, in no order, may overlap) and items (sorted distinct
    item_ids). Null and empty texts have no words and share none; items without an
    item_id mark words but are not listed. Repeated rows each get their own result.
    """
    if span <= GRAM:
        raise ValueError(f"span must be over {GRAM} words")
    lengths = _fingerprinted(benchmark, "item_id", span, [], None, whole=True).select("n_words").distinct()
    short = sorted(row.n_words for row in lengths.filter(F.col("n_words").between(1, span - 1)).collect())
    items = (
        _fingerprinted(benchmark, "item_id", span, short, None, whole=True)
        .select("item_id", F.explode("prints").alias("item"))
        .select("item_id", F.col("item.key").alias("key"), F.struct("item.gram", "item.before", "item.after").alias("item"))
    )
    wanted = docs.sparkSession.sparkContext.broadcast(_bit_map(items.select("key")))
    prints = (
        _fingerprinted(docs, "doc_id", span, short, wanted, whole=False)
        .withColumn("_row", F.monotonically_increasing_id())
        .select("_row", "doc_id", "n_words", F.explode_outer("prints").alias("print"))
        .withColumn("key", F.coalesce("print.key", -1 - F.col("_row")))  # rows without any are spread out
    )
    before = _alike(F.col("print.before"), F.col("item.before"), span - GRAM)
    after = _alike(F.col("print.after"), F.col("item.after"), span - GRAM)
    words = F.size(F.split("item.gram", " "))
    matched = (
        prints.join(items, "key", "left")
        .withColumn("before", before)
        .withColumn("after", after + words)
        .withColumn("hit", (F.col("print.gram") == F.col("item.gram")) & ((F.col("before") + F.col("after") >= span) | (F.size("item.before") + F.size("item.after") == 0)))
    )
    spans = F.transform("print.at", lambda at: F.struct((at - F.col("before")).alias("from"), (at + F.col("after")).alias("to")))
    return (
        matched.groupBy("_row")
        .agg(
            F.first("doc_id").alias("doc_id"),
            F.first("n_words").alias("n_words"),
            F.flatten(F.collect_set(F.when(F.col("hit"), spans))).alias("spans"),
            F.array_sort(F.collect_set(F.when(F.col("hit"), F.col("item_id")))).alias("items"),
        )
        .drop("_row")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, span: int = SPAN_WORDS) -> DataFrame:
    """All rows and columns of ``docs`` whose text shares nothing with a benchmark item."""
    rows = store(number_rows(docs), "documents")
    shared = benchmark_overlap(rows.select(F.col("row").alias("doc_id"), "doc.text"), benchmark, span)
    hit = store(shared.filter(F.size("spans") > 0).select(F.col("doc_id").alias("row")), "hits")
    return rows.join(hit, "row", "left_anti").select("doc.*")


def hit_words(spans: Column) -> Column:
    """How many words lie in any of the spans."""
    return F.size(F.array_distinct(F.flatten(F.transform(spans, lambda s: F.sequence(s["from"], s["to"] - 1))))).cast("long")

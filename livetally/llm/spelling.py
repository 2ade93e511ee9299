"""Groups of spelling variants: words that differ by one letter from a far more frequent one.

Two words one edit apart have either their first or their last halves in common, so the
vocabulary is dealt into buckets by halves and no pair is missed. Within a bucket a bit-sliced
index answers all words at once: for each position and letter it holds one bit for every word
with that letter there. Reading a word letter by letter, two sets are kept as bits: the words that match
so far without an error, and those that match with one, be it a replaced letter (same
position) or an additional one (shifted by one).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from livetally.llm.tables import join_group, look_up, store

RUN = "[A-Za-zÀ-ÿ]+"
TYPO_STEP = 31  # one in so many words loses a letter
LEAST_LENGTH = 7
LEAST_COUNT = 2
FORM_RATIO = 10
BUCKET_WORDS = 4096  # about so many words for each bucket of small groups
PART_WORDS = 32_768  # most words of one half that are indexed together
CHUNK_WORDS = 512  # words read against an index at once


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, everything else as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def misspell(doc_id: Column, word: Column) -> Column:
    """The word without one letter where a checksum of document and word says so: typos whose origin is known."""
    checksum = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word).cast("binary"))
    at = (checksum % F.length(word)).cast("int")
    shorter = F.concat(F.substring(word, F.lit(1), at), F.substring(word, at + 2, F.length(word)))
    return F.when(checksum % TYPO_STEP == 0, shorter).otherwise(word)


def count_words(docs: DataFrame, spell=misspell, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of all texts with the number of times n they occur.

    A word is a longest run of letters from A to Z or between U+00C0 and U+00FF, with A-Z in lower
    case, passed through ``spell`` with its doc_id. Words shorter than ``least_length`` or rarer
    than ``least_count`` are left out. A null text has no words.
    """
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all(lower_ascii(F.col("text").cast("string")), F.lit(RUN), F.lit(0))).alias("run"))
    long = runs.filter(F.length("run") >= least_length)  # spelling only shortens
    words = long.select(spell(F.col("doc_id"), F.col("run")).alias("word")).filter(F.length("word") >= least_length)
    return words.groupBy("word").agg(F.count("*").alias("n")).filter(F.col("n") >= least_count)


class LetterIndex:
    """One bit for every word at each (position, letter)."""

    def __init__(self, letters: np.ndarray) -> None:
        self.words, self.length = letters.shape
        self.letters = letters
        self.width = -(-self.words // 64)

    def rows(self, position: int, wanted: np.ndarray) -> np.ndarray:
        """For each wanted letter, the bits of the words that have it at a position."""
        if position >= self.length:
            return np.zeros((len(wanted), self.width), dtype=np.uint64)
        known, which = np.unique(wanted, return_inverse=True)
        bits = np.zeros((len(known), self.width * 8), dtype=np.uint8)
        packed = np.packbits(self.letters[:, position] == known[:, None], axis=1, bitorder="little")
        bits[:, : packed.shape[1]] = packed
        return bits.view(np.uint64)[which]


def one_edit(queries: np.ndarray, index: LetterIndex, half: int, same_start: bool) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, indexed word) that differ by exactly one edit; words are rows of letters.

    Indexed words are as long as the queries or one letter longer. Of words whose first ``half``
    letters agree and of those where they don't, only the ones that ``same_start`` names are returned.
    """
    count, length = queries.shape
    longer = index.length > length
    exact = np.full((count, index.width), ~np.uint64(0))
    edited = np.zeros_like(exact)
    start = exact
    for position in range(length):
        here = index.rows(position, queries[:, position])
        if longer:  # after an additional letter all others stand one place further on
            edited = (edited | exact) & index.rows(position + 1, queries[:, position])
        else:
            edited = (edited & here) | (exact & ~here)
        exact = exact & here
        if position + 1 == half:
            start = exact
    found = edited | exact if longer else edited
    found = found & (start if same_start else ~start)
    bits = np.unpackbits(found.view(np.uint8), axis=1, count=index.words, bitorder="little")
    return np.nonzero(bits)


def _letters(words: np.ndarray, length: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(len(words), length)


def _bucket_pairs(group: pd.DataFrame) -> pd.DataFrame:
    """The near words within one bucket, in both directions."""
    length, same_start = int(group["length"].iloc[0]), bool(group["start"].iloc[0])
    words, counts, sizes = group["word"].to_numpy(dtype=object), group["n"].to_numpy(), group["word"].str.len().to_numpy()
    asking = np.flatnonzero(group["asks"].to_numpy())
    left, right = [np.zeros(0, dtype=np.int64)], [np.zeros(0, dtype=np.int64)]
    for size in (length, length + 1):
        indexed = np.flatnonzero(group["indexed"].to_numpy() & (sizes == size))
        if not len(asking) or not len(indexed):
            continue
        index, queries = LetterIndex(_letters(words[indexed], size)), _letters(words[asking], length)
        for low in range(0, len(queries), CHUNK_WORDS):
            query, other = one_edit(queries[low : low + CHUNK_WORDS], index, length // 2, same_start)
            pair = asking[query + low], indexed[other]
            left += pair if size > length else pair[:1]  # a longer word asks nothing itself
            right += pair[::-1] if size > length else pair[1:]
    word, near = np.concatenate(left), np.concatenate(right)
    return pd.DataFrame({"word": words[word], "near": words[near], "near_n": counts[near]})


def near_words(words: DataFrame, bucket_words: int = BUCKET_WORDS, part_words: int = PART_WORDS) -> DataFrame:
    """All pairs of words that differ by one inserted, deleted or replaced letter, in both directions.

    ``words`` has distinct words, of letters up to U+00FF, and their counts n. Returns word, near
    and near_n. Words that share a half with more than ``part_words`` others are dealt into parts,
    and a task indexes one part and reads another against it.
    """
    # A pair's bucket depends on the shorter word's length: a word's own, or one less than it.
    own, cut = F.length("word"), lambda size: F.floor(size / 2).cast("int")
    side = lambda size, start: F.struct(
        size.cast("int").alias("length"),
        F.lit(start).alias("start"),
        (F.substring("word", F.lit(1), cut(size)) if start else F.right("word", size - cut(size))).alias("half"),
    )
    sides = words.select("word", "n", F.inline(F.array(*(side(size, start) for size in (own, own - 1) for start in (True, False)))))
    keyed = sides.withColumn("key", F.xxhash64("length", "start", "half")).drop("half")
    sized = join_group(keyed, "key", "word", F.count("*").alias("size")).filter("size > 1")
    buckets = max(1, -(-words.count() // bucket_words))
    parted = sized.withColumn("parts", F.ceil(F.col("size") / part_words).cast("int"))
    parted = parted.withColumn("part", F.pmod(F.xxhash64("word"), "parts").cast("int"))
    # Small groups share buckets; a large one has a square of cells, (indexed part, asking part).
    others = F.sequence(F.lit(0), F.col("parts") - 1)
    cells = F.array_union(F.transform(others, lambda k: F.col("part") * F.col("parts") + k), F.transform(others, lambda k: k * F.col("parts") + F.col("part")))
    rows = parted.select(
        "word", "n", "length", "start", "parts", "part", F.when(F.col("parts") > 1, F.col("key")).otherwise(F.pmod("key", F.lit(buckets))).alias("bucket"), F.explode(cells).alias("cell")
    )
    indexed = F.floor(F.col("cell") / F.col("parts")) == F.col("part")
    asks = (F.col("cell") % F.col("parts") == F.col("part")) & (own == F.col("length"))
    placed = rows.select("word", "n", "length", "start", "bucket", "cell", indexed.alias("indexed"), asks.alias("asks")).filter("indexed OR asks")
    return placed.groupBy("length", "start", "bucket", "cell").applyInPandas(_bucket_pairs, "word string, near string, near_n long")


def spelling_forms(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """The more frequent word that each word is probably a variant of.

    ``words`` has distinct words and their counts n, as `count_words` gives them. The form of a word is its most
    frequent near word (the smallest of equals), if that is at least ``ratio`` times as frequent.
    Returns word, form (null if none), root (where following the forms ends; the word itself
    if it has none), n, n_near (number of near words) and form_n. An empty table stays empty.
    """
    words = store(words.select("word", "n"), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("least"), F.col("near")))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.least") >= ratio * F.col("n")
    formed = words.join(near, "word", "left").select(
        "word",
        F.when(is_form, F.col("best.near")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
        F.when(is_form, -F.col("best.least")).alias("form_n"),
    )
    formed = store(formed, "forms")
    # Every step multiplies the count, so chains are short; each round doubles the steps taken.
    links = formed.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        ends = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = look_up(links, "root", "word", ends)
        links = store(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if links.filter("moved").isEmpty():
            break
        links = links.drop("moved")
    found = formed.join(links.drop("moved"), "word", "left")
    return found.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

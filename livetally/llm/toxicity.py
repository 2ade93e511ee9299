"""Toxicity scores from a weighted lexicon, matched by Aho-Corasick.

Texts are folded first: case, look-alike letters and digits used as letters. The
lexicon has words and word beginnings, weighted by how much more often they stand in
toxic texts; it is learned from labelled documents, as are the phrases that make its
entries harmless. One pass of the automaton finds all
entries and the harmless phrases that cancel them. The weight found, normalised by
the text's length, becomes a probability by the share of toxic documents among those
with a similar value.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ENTRIES = 5000
MIN_WEIGHT = 2.5
BEGINNING = 5  # letters of the word beginnings that the lexicon may hold

# Letters of other scripts that look like Latin ones.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p", "ѕ": "s", "т": "t", "у": "y", "х": "x",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "ν": "v", "χ": "x",
}
# Digits written for letters.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t"}
HARMLESS_TEXTS = 3  # harmless texts that a learned exception phrase stands in
# Phrases whose words are harmless together, besides those that are learned.
EXCEPTIONS = ("class clown", "clown fish", "trash can", "trash bag", "trash bin", "trash collection")


class _Folding(dict):
    """Translation table that folds letters and turns all else into blanks, made as letters come up."""

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        if 0xFF01 <= code <= 0xFF5E:  # full-width forms of ASCII
            letter = chr(code - 0xFEE0)
        letter = letter.lower()
        letter = LOOKALIKES.get(letter, DIGITS.get(letter, letter))
        self[code] = letter if letter.isalpha() else " "
        return self[code]


FOLDING = _Folding()


def fold(text: str | None) -> str:
    """A text as folded words, with a blank on either side."""
    return f" {(text or '').translate(FOLDING)} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded words and word beginnings (ending in *), and the calibration:
    from each of ``levels`` on, the matching one of ``rates`` is the probability."""

    weights: tuple[tuple[str, float], ...]
    levels: tuple[float, ...] = (0.0, 1e-9)
    rates: tuple[float, ...] = (0.0, 1.0)
    exceptions: tuple[str, ...] = field(default=EXCEPTIONS)


@lru_cache(maxsize=4)
def _automaton(weights: tuple, exceptions: tuple):
    import ahocorasick

    found = ahocorasick.Automaton()
    for entry, weight in weights:
        pattern = f" {entry[:-1]}" if entry.endswith("*") else f" {entry} "
        found.add_word(pattern, (len(pattern), weight))
    for phrase in exceptions:
        pattern = f" {' '.join(fold(phrase).split())} "
        found.add_word(pattern, (len(pattern), 0.0))
    found.make_automaton()
    return found


def level(text: str | None, lexicon: Lexicon) -> float:
    """Weight of the entries found, for a text of usual length; less for longer ones."""
    if not lexicon.weights:
        return 0.0
    folded = fold(text)
    hits, harmless = [], []
    for end, (length, weight) in _automaton(lexicon.weights, lexicon.exceptions).iter(folded):
        (hits if weight else harmless).append((end - length + 1, end, weight))
    total, first = 0.0, len(folded)  # where the phrases that end no earlier than a hit begin
    for start, end, weight in reversed(hits):  # hits and phrases come in the order of their ends
        while harmless and harmless[-1][1] >= end:
            first = min(first, harmless.pop()[0])
        total += weight if start < first else 0.0
    return total / math.sqrt(1 + len(folded) / 1000) if total else 0.0


def score_text(text: str | None, lexicon: Lexicon) -> float:
    """Probability that a text is toxic."""
    return lexicon.rates[max(0, bisect_right(lexicon.levels, level(text, lexicon)) - 1)]


def _terms(word: str) -> list[str]:
    return [word, f"{word[:BEGINNING]}*"] if len(word) >= BEGINNING else [word]


def _counted(labelled: DataFrame) -> DataFrame:
    """For each term, in how many places it stands in toxic texts and how often in others.

    Places with the same neighbouring words count once, so copies of a toxic
    document don't make its other words look toxic.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 1000):
                part = batch.slice(low, 1000)
                places, others = set(), Counter()
                for text, toxic in zip(part.column(0), part.column(1).to_pylist(), strict=True):
                    words = fold(text.as_py()).split()
                    if toxic:
                        for before, word, after in zip(["", *words], words, [*words[1:], ""], strict=False):
                            place = zlib.crc32(f"{before} {after}".encode("utf-8", "replace"))
                            places.update((term, place) for term in _terms(word))
                    else:
                        others.update(words)
                for word, n in list(others.items()):
                    for term in _terms(word)[1:]:
                        others[term] += n
                rows = [(term, place, 0) for term, place in places] + [(term, None, n) for term, n in others.items()]
                columns = zip(*rows, strict=True) if rows else ([], [], [])
                kinds = (pa.string(), pa.int64(), pa.int64())
                yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["term", "place", "others"])

    rows = labelled.select(F.col("text").cast("string"), F.col("toxic") == 1).mapInArrow(count, "term string, place long, others long")
    distinct = rows.groupBy("term", "place").agg(F.sum("others").alias("others"))
    return distinct.groupBy("term").agg(F.count("place").alias("places"), F.sum("others").alias("others"))


def learn_lexicon(labelled: DataFrame, max_entries: int = MAX_ENTRIES, min_weight: float = MIN_WEIGHT) -> Lexicon:
    """Learn a lexicon from texts labelled toxic (1) or not (0).

    ``labelled`` has text and toxic; rows without a label are left out. The ``max_entries``
    entries of most weight over all are kept. Without toxic or without other texts the
    lexicon is empty and every score is the share of toxic texts.
    """
    labelled = labelled.filter(F.col("toxic").isin(0, 1)).select("text", "toxic")
    toxic, every, letters, toxic_letters = labelled.agg(
        F.coalesce(F.sum("toxic"), F.lit(0)), F.count("*"), F.sum(F.length("text")), F.sum(F.length("text") * F.col("toxic"))
    ).first()
    others = every - toxic
    if not toxic or not others:
        rate = toxic / every if every else 0.0
        return Lexicon((), (0.0,), (rate,))
    weight = F.log((F.col("places") + 0.5) / (toxic_letters or 1)) - F.log((F.col("others") + 0.5) / ((letters or 0) - (toxic_letters or 0) or 1))
    best = (
        _counted(labelled)
        .withColumn("weight", weight)
        .filter((F.col("places") >= max(5, toxic // 200)) & (F.col("weight") >= min_weight))
        .orderBy(F.desc(F.col("weight") * F.col("places")), "term")
        .limit(max_entries)
        .collect()
    )
    weights = {row.term: row.weight for row in best}
    covered = {t for t in weights if not t.endswith("*") and weights.get(f"{t[:BEGINNING]}*", 0) >= weights[t]}
    entries = tuple(sorted((t, round(w, 4)) for t, w in weights.items() if t not in covered))
    learned = _harmless_phrases({term for term, _ in entries}, labelled, max_entries)
    return _calibrated(Lexicon(entries, exceptions=(*EXCEPTIONS, *learned)), labelled)


def _harmless_phrases(entries: set[str], labelled: DataFrame, most: int) -> list[str]:
    """Pairs of words that hold an entry and stand in several harmless texts, but in no toxic one."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter = Counter()
            for text, toxic in zip(batch.column(0), batch.column(1).to_pylist(), strict=True):
                words = fold(text.as_py()).split()
                hit = [not entries.isdisjoint(_terms(word)) for word in words]
                found.update({(f"{a} {b}", toxic) for a, b, x, y in zip(words, words[1:], hit, hit[1:], strict=False) if x or y})
            phrases, toxic = zip(*found, strict=True) if found else ((), ())
            yield pa.record_batch([pa.array(phrases, pa.string()), pa.array(toxic, pa.bool_()), pa.array(found.values(), pa.int64())], names=["phrase", "toxic", "texts"])

    rows = labelled.select(F.col("text").cast("string"), F.col("toxic") == 1).mapInArrow(pairs, "phrase string, toxic boolean, texts long")
    counts = rows.groupBy("phrase").agg(F.bool_or("toxic").alias("toxic"), F.sum("texts").alias("texts"))
    best = counts.filter(~F.col("toxic") & (F.col("texts") >= HARMLESS_TEXTS)).orderBy(F.desc("texts"), "phrase").limit(most)
    return [row.phrase for row in best.collect()]


def _calibrated(lexicon: Lexicon, labelled: DataFrame) -> Lexicon:
    """Give each level of found weight the share of toxic texts, never falling with the level."""
    step = 4  # levels for each doubling

    def leveled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [level(text.as_py(), lexicon) for text in batch.column(0)]
            steps = [max(-99, math.floor(step * math.log2(value))) if value else -100 for value in found]
            yield pa.record_batch([pa.array(steps, pa.int32()), batch.column(1).cast(pa.int64())], names=["step", "toxic"])

    rows = labelled.select(F.col("text").cast("string"), F.col("toxic").cast("long")).mapInArrow(leveled, "step int, toxic long")
    counts = rows.groupBy("step").agg(F.sum("toxic"), F.count("*")).orderBy("step").collect()
    blocks: list[list[int]] = []  # first and last step, toxic texts, texts
    for at, toxic, texts in counts:
        blocks.append([at, at, toxic, texts])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][3] >= blocks[-1][2] * blocks[-2][3]:
            _, last, toxic, texts = blocks.pop()
            blocks[-1] = [blocks[-1][0], last, blocks[-1][2] + toxic, blocks[-1][3] + texts]
    # Values that lie between two blocks belong to the lower one, unless nothing was found there.
    levels = [0.0, *(2 ** (first / step) if last > -100 else 1e-9 for (_, last, _, _), (first, _, _, _) in zip(blocks, blocks[1:], strict=False))]
    rates = [(toxic + 0.1) / (texts + 0.2) for _, _, toxic, texts in blocks]
    return Lexicon(lexicon.weights, tuple(levels), tuple(rates), lexicon.exceptions)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """doc_id and score (0 to 1, higher: more likely toxic) of every row.

    ``docs`` has doc_id and text; other columns are ignored. Null and empty texts get the
    score of texts in which nothing was found.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [score_text(text.as_py(), lexicon) for text in batch.column(1)]
            yield pa.record_batch([batch.column(0), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(score, "doc_id long, score double")

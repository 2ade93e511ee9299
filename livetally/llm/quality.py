"""Document quality without labels: weak labellers, their accuracies, and a linear scorer.

Simple heuristics vote on every document. Expectation-maximisation over the counts of all
vote patterns estimates how each heuristic votes on good and on bad documents, and
so the probability that a document with given votes is good. These posteriors train
a logistic scorer on hashed features, which then scores all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.words import gram_hashes, text_groups, words_of

TRAINING_DOCUMENTS = 20_000
TRAINING_SHARDS = 8
PASSES = 6
RATE = 2.0
KEPT = 0.4  # below the middle, so that documents in doubt stay

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is it for on with as was by be at an this that are or from not have "
    "der die und das den von zu mit sich des auf für ist im dem nicht ein eine als auch "
    "le les et un une est que pour dans qui sur au du pas par avec la de en "
    "el los las y del se con una su al lo como más o por para"
).split()

LABELLERS = ("symbols", "punctuation_runs", "capitals", "separators", "stuttering", "repetition", "function_words")
BAD, UNSURE, GOOD = 0, 1, 2
# How labellers are expected to vote on good and on bad documents, and the share of all
# documents that this expectation weighs as much as.
EXPECTED = np.array([[0.01, 0.09, 0.9], [0.4, 0.1, 0.5]])
TRUST = 0.05

# Classes of bytes, whose triples are features: letters, digits, blanks, bytes beyond
# ASCII, and groups of punctuation.
BYTE_CLASS = np.full(256, 15, dtype=np.uint16)
for number, members in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n\r", bytes(range(128, 256)), b".,", b"!", b"?", b"#", b"$", b"%", b"&", b"*", b"|")
):
    BYTE_CLASS[list(members)] = number
WORD_SLOTS = 4096
STUTTER = 1  # extra feature: a word that repeats the one before
FEATURES = 16**3 + WORD_SLOTS + STUTTER


@dataclass(frozen=True)
class Scorer:
    """Weights of the hashed features and a constant."""

    weights: np.ndarray
    constant: float


def _bytes_of(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as bytes, each closed by a line break, and where each begins."""
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    begins = np.cumsum([0, *(len(text) + 1 for text in encoded)])[:-1]
    return np.frombuffer(b"\n".join([*encoded, b""]), dtype=np.uint8), begins


def _share(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return part / np.maximum(whole, 1)


def vote(texts: list[str | None]) -> np.ndarray:
    """Votes of all labellers on texts, one row for each text."""
    raw, begins = _bytes_of(texts)
    words = words_of(texts)
    count = len(texts)
    kinds = BYTE_CLASS[raw]
    total = lambda mask: np.add.reduceat(mask, begins, dtype=np.int64)
    number = np.diff(words.first)
    per_text = lambda mask: np.bincount(words.text[: len(mask)][mask], minlength=count)
    upper, lower = total(kinds == 1), total(kinds == 0)
    symbols = _share(total((kinds >= 9) & (kinds <= 13)), total(raw > 0))
    runs = _share(total(np.r_[(kinds[1:] == kinds[:-1]) & (kinds[1:] >= 7), False]), number)
    separators = _share(total(kinds == 14), number)
    hashes, text = words.hashes, words.text
    stutter = _share(per_text((hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])), number)
    grams = gram_hashes(words, 3)
    inside = grams != np.iinfo(np.uint64).max
    keyed = np.unique(grams[inside] ^ (text[inside].astype(np.uint64) << np.uint64(48)), return_index=True)[1]
    distinct = np.bincount(text[inside][keyed], minlength=count)
    every = np.bincount(text[inside], minlength=count)
    repeated = _share(every - distinct, every)
    function = _share(per_text(np.isin(hashes, words_of([" ".join(STOP_WORDS)]).hashes)), number)
    long = number >= 20
    votes = np.full((count, len(LABELLERS)), UNSURE, dtype=np.int8)
    for column, bad, good in (
        (0, symbols > 0.03, symbols < 0.002),
        (1, (runs > 0.2) & long, runs < 0.02),
        (2, (upper > lower) & (upper + lower >= 20), upper < 0.1 * lower),
        (3, (separators > 0.1) & long, separators == 0),
        (4, (stutter > 0.2) & long, stutter < 0.05),
        (5, (repeated > 0.3) & long, repeated < 0.05),
        (6, (function < 0.08) & long, function > 0.15),
    ):
        votes[good, column] = GOOD
        votes[bad, column] = BAD
    votes[number == 0] = UNSURE
    return votes


def features(texts: list[str | None]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Hashed features of texts: their numbers and values, of length 1 as vectors."""
    raw, begins = _bytes_of(texts)
    words = words_of(texts)
    kinds = BYTE_CLASS[raw]
    triples = (kinds[:-2] << 8) + (kinds[1:-1] << 4) + kinds[2:]
    slots = (words.hashes % np.uint64(WORD_SLOTS)).astype(np.int64) + 16**3
    slots[1:][(words.hashes[1:] == words.hashes[:-1]) & (words.text[1:] == words.text[:-1])] = FEATURES - 1
    ends = [*begins[1:], len(raw)]
    found = []
    for text, (low, high) in enumerate(zip(begins, ends, strict=True)):
        counts = np.bincount(triples[low : max(low, high - 3)], minlength=FEATURES)
        counts += np.bincount(slots[words.first[text] : words.first[text + 1]], minlength=FEATURES)
        numbers = np.flatnonzero(counts)
        values = np.sqrt(counts[numbers])
        found.append((numbers, values / max(1.0, np.sqrt((values**2).sum()))))
    return found


def estimate_labellers(patterns: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Probability that a document is good for each pattern of votes, given how often each occurs.

    Starts from the patterns' majorities, where a single vote against outweighs; then
    estimates each labeller's votes on good and bad documents, and the posteriors, in turn.
    """
    if not patterns:
        return {}
    votes = np.array(list(patterns), dtype=np.int64)
    counts = np.array([patterns[p] for p in patterns], dtype=np.float64)
    good = np.where((votes == BAD).any(axis=1), 0.1, 0.9)
    for _ in range(rounds):
        odds = np.log((counts @ good + 1) / (counts @ (1 - good) + 1))
        for labeller in range(votes.shape[1]):
            cast = [votes[:, labeller] == v for v in (BAD, UNSURE, GOOD)]
            seen = np.array([[counts[v] @ side[v] for v in cast] for side in (good, 1 - good)]) + EXPECTED * (1 + TRUST * counts.sum())
            chance = np.log(seen / seen.sum(axis=1, keepdims=True))
            odds = odds + (chance[0] - chance[1])[votes[:, labeller]]
        good = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return dict(zip(patterns, good.tolist(), strict=True))


def _columns(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("text").cast("string"))


def vote_patterns(docs: DataFrame) -> dict[tuple[int, ...], int]:
    """How many documents have each pattern of votes: at most 3 to the number of labellers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, texts in text_groups(batch.column(0)):
                patterns, numbers = np.unique(vote(texts), axis=0, return_counts=True)
                yield pa.record_batch([pa.array(["".join(map(str, p)) for p in patterns]), pa.array(numbers, pa.int64())], names=["votes", "n"])

    rows = _columns(docs).mapInArrow(count, "votes string, n long").groupBy("votes").agg(F.sum("n").alias("n")).collect()
    return {tuple(map(int, row.votes)): row.n for row in sorted(rows)}


def fit_scorer(docs: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> Scorer:
    """Train the linear scorer on posteriors of the weak labels.

    The labellers' accuracies come from all documents. The scorer learns from about
    ``training_documents`` of them, drawn at random; each of a few shards
    trains on its part, and the weights are averaged.
    """
    patterns = vote_patterns(docs)
    posterior = estimate_labellers(patterns)
    share = training_documents / max(1, sum(patterns.values()))
    picked = _columns(docs).filter(F.rand(0) < share).withColumn("shard", F.floor(F.rand(1) * TRAINING_SHARDS))

    def train(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        texts = sorted(group["text"].tolist(), key=lambda text: text or "")
        wanted = np.array([posterior.get(tuple(v), 0.5) for v in vote(texts).tolist()])
        rows = features(texts)
        weights, constant = np.zeros(FEATURES), 0.0
        order = np.random.default_rng(0)
        for number in range(PASSES):
            for k in order.permutation(len(rows)):
                at, values = rows[k]
                error = wanted[k] - 1 / (1 + np.exp(-np.clip(weights[at] @ values + constant, -30, 30)))
                step = RATE / (1 + number) * error
                weights[at] += step * values
                constant += 0.1 * step
        used = np.flatnonzero(weights)
        return pd.DataFrame({"feature": [-1, *used], "weight": [constant, *weights[used]]})

    trained = picked.groupBy("shard").applyInPandas(train, "feature int, weight double")
    total = trained.groupBy("feature").agg(F.sum("weight").alias("weight")).toPandas()  # at most FEATURES + 1 rows
    weights = np.zeros(FEATURES + 1)  # the last one is the constant
    weights[total["feature"]] = total["weight"] / TRAINING_SHARDS
    return Scorer(weights[:-1], float(weights[-1]))


def score_quality(docs: DataFrame, scorer: Scorer, column: str = "quality") -> DataFrame:
    """All rows and columns of ``docs`` with the probability of being good as one more column.

    ``docs`` has text. Null and empty texts have no features and get 0.
    """

    def score(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            scores = []
            for _, group in text_groups(batch):
                for text, (at, values) in zip(group, features(group), strict=True):
                    margin = float(scorer.weights[at] @ values) + scorer.constant
                    scores.append(1 / (1 + np.exp(-min(30.0, max(-30.0, margin)))) if text and text.strip() else 0.0)
            yield pa.array(scores, pa.float64())

    return docs.withColumn(column, F.arrow_udf(score, "double")(F.col("text").cast("string")))


def keep_good(docs: DataFrame, kept: float = KEPT) -> DataFrame:
    """All rows and columns of ``docs`` that a scorer fitted on them gives at least ``kept``."""
    rows = docs.select(F.col("text"), F.struct("*").alias("doc"))
    return score_quality(rows, fit_scorer(docs)).filter(F.col("quality") >= kept).select("doc.*")

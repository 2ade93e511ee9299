"""Best-fit packing of tokenized documents into training sequences.

Documents become token pieces no longer than a sequence; a grouping genetic
algorithm then fills as few sequences as it can. An individual is one way to
group the pieces of a shard into sequences. A crossover takes whole well-filled
sequences of one parent, drops the other parent's sequences that share pieces
with them, and puts the displaced pieces back by best fit. Shards hold a bounded
number of pieces. Each shard is evolved on several islands, and between epochs
the best individual of an island moves on to the next one. The search of an island
ends when its grouping is proven best or many generations found none with fewer sequences.
"""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.tables import store
from livetally.llm.tokens import encoder

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
SHARD_PIECES = 20_000
ISLANDS = 2
EPOCHS = 2
PATIENCE = 30  # generations without a gain after which an island's search ends
POPULATION = 8

PIECE_FIELDS = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("piece", pa.int32()),
        ("start", pa.int64()),
        ("length", pa.int64()),
        ("ids", pa.binary()),
    ]
)


def token_pieces(docs: DataFrame, ranks_path: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Cut documents into pieces of at most ``tokens`` token ids.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text
    counts as empty, and an empty one is a piece that holds the end mark alone. Only
    longer documents are cut: every piece but the first is full. Repeated rows and
    rows without a doc_id are documents of their own.

    Returns doc_id, piece (from 0), start (ids before it), length and ids (binary,
    little-endian unsigned 32-bit). ``ranks_path`` is the rank file of a byte-level
    vocabulary and must be readable on every executor.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path).ids
        for batch in batches:
            for low in range(0, batch.num_rows, 256):  # keeps the ids of few documents in memory
                rows = []
                part = batch.slice(low, 256)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1), strict=True):
                    ids = encode(text.as_py(), END_OF_DOCUMENT)
                    first = len(ids) % tokens or tokens
                    starts = [0, *range(first, len(ids), tokens)]
                    for piece, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)], strict=True)):
                        rows.append((doc_id, piece, start, end - start, ids[start:end].tobytes()))
                yield pa.record_batch(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), PIECE_FIELDS.types, strict=True)],
                    schema=PIECE_FIELDS,
                )

    columns = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return columns.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


class Filling:
    """Sequences being filled, found by their free room."""

    def __init__(self, room: int, groups: list[list[int]], lengths: list[int]) -> None:
        self.lengths, self.groups = lengths, groups
        self.by_room: list[list[int]] = [[] for _ in range(room + 1)]
        self.open = 0  # bit r is set if a sequence with r free tokens exists
        self.room = room
        for number, group in enumerate(groups):
            self._put(number, room - sum(lengths[i] for i in group))

    def _put(self, number: int, free: int) -> None:
        self.by_room[free].append(number)
        self.open |= 1 << free

    def add(self, item: int) -> None:
        """Put a piece where it leaves the least room, or into a new sequence."""
        length = self.lengths[item]
        fitting = self.open >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            number = self.by_room[free].pop()
            if not self.by_room[free]:
                self.open ^= 1 << free
            self.groups[number].append(item)
        else:
            free, number = self.room, len(self.groups)
            self.groups.append([item])
        self._put(number, free - length)


def best_fit(items: list[int], lengths: list[int], room: int, groups: list[list[int]] | None = None) -> list[list[int]]:
    """Add pieces to sequences, longest first, each where it fits best."""
    filling = Filling(room, [list(group) for group in groups or []], lengths)
    for item in sorted(items, key=lengths.__getitem__, reverse=True):
        filling.add(item)
    return filling.groups


def fitness(groups: list[list[int]], lengths: list[int], room: int) -> tuple[int, float]:
    """Fewer sequences first; among equals, unevenly filled ones, which leave room to gain."""
    return -len(groups), sum((sum(lengths[i] for i in group) / room) ** 2 for group in groups)


def crossover(
    mother: list[list[int]], father: list[list[int]], lengths: list[int], room: int, rng: random.Random
) -> list[list[int]]:
    """Inject well-filled sequences of the father and best-fit what they displace."""
    full = [group for group in father if sum(lengths[i] for i in group) >= 0.99 * room]
    injected = rng.sample(full, len(full) // 4) if full else []
    taken = {item for group in injected for item in group}
    kept, displaced = [], []
    for group in mother:
        if taken.isdisjoint(group):
            kept.append(group)
        else:
            displaced += [item for item in group if item not in taken]
    worst = sorted(range(len(kept)), key=lambda k: sum(lengths[i] for i in kept[k]))[: max(1, len(kept) // 50)]
    displaced += [item for k in worst for item in kept[k]]  # the mutation: the emptiest are dissolved
    dissolved = set(worst)
    return best_fit(displaced, lengths, room, injected + [g for k, g in enumerate(kept) if k not in dissolved])


def least_sequences(lengths: list[int], room: int) -> int:
    """A number of sequences that no grouping can go below.

    Pieces longer than half a sequence never share one. For any length k, the pieces from k up to
    half a sequence fit only beside those that leave k tokens or more free, or into further sequences.
    """
    counts = np.bincount(lengths, minlength=room + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * np.arange(room + 1))
    half = room // 2
    k = np.arange(half + 1)
    free = (number[room - k] - number[half]) * room - (tokens[room - k] - tokens[half])
    small = tokens[half] - np.where(k > 0, tokens[k - 1], 0)
    return int(number[room] - number[half] + max(0, (-((free - small) // room)).max()))


def evolve(lengths: list[int], room: int, seed: str, elites: list[list[list[int]]], patience: int = PATIENCE) -> list[list[int]]:
    """The best grouping found by a population that starts from best fit and any elites.

    Ends when no grouping can have fewer sequences, or when none with fewer was found for ``patience`` generations.
    """
    rng = random.Random(seed)
    scored = lambda groups: (fitness(groups, lengths, room), groups)
    everything = list(range(len(lengths)))
    population = [scored(groups) for groups in (best_fit(everything, lengths, room), *elites)]
    least = least_sequences(lengths, room)
    best = min(population, key=lambda one: len(one[1]))[1]
    if len(best) <= least:
        return best
    while len(population) < POPULATION:
        start = everything[:]
        rng.shuffle(start)
        filling = Filling(room, [], lengths)
        for item in start:
            filling.add(item)
        population.append(scored(filling.groups))
    by_score = lambda one: one[0]
    population.sort(key=by_score, reverse=True)
    idle = 0
    while len(population[0][1]) > least and idle < patience:
        fewest = len(population[0][1])
        father, mother = population[0][1], rng.choice(population[1:])[1]
        children = [crossover(mother, father, lengths, room, rng), crossover(father, mother, lengths, room, rng)]
        population = sorted([*population, *map(scored, children)], key=by_score, reverse=True)[:POPULATION]
        idle = idle + 1 if len(population[0][1]) == fewest else 0
    return population[0][1]


def _to_genome(groups: list[list[int]], count: int) -> bytes:
    genome = np.zeros(count, dtype="<i4")
    for number, group in enumerate(groups):
        genome[group] = number
    return genome.tobytes()


def _to_groups(genome: bytes) -> list[list[int]]:
    numbers = np.frombuffer(genome, dtype="<i4")
    order = np.argsort(numbers, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1) if len(part)]


def pack_pieces(pieces: DataFrame, tokens: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """Give every piece a place in a sequence of at most ``tokens`` tokens.

    ``pieces`` has ``length`` (1 to ``tokens``) and any other columns. Returns all of
    its rows and columns, with ``sequence_id`` (long) and ``offset`` (long), where the
    pieces of a sequence follow each other without gaps from 0. An empty table stays
    empty.
    """
    stored = store(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    shards = max(1, -(-stored.count() // shard_pieces))
    items = stored.select("_row", F.col("length").cast("int").alias("length"), F.pmod(F.xxhash64("_row"), F.lit(shards)).alias("shard"))
    partial = items.filter(F.col("length") < tokens).withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
    individual = "shard long, island int, sequences int, genome binary"

    def ordered(group: pd.DataFrame) -> list[int]:
        return group.sort_values("_row")["length"].tolist()

    def evolved(epoch: int, key: tuple, group: pd.DataFrame, elites: list[bytes]) -> pd.DataFrame:
        lengths = ordered(group)
        best = evolve(lengths, tokens, f"{key[0]}-{key[1]}-{epoch}", [_to_groups(genome) for genome in elites])
        return pd.DataFrame(
            {"shard": [key[0]], "island": [key[1]], "sequences": [len(best)], "genome": [_to_genome(best, len(lengths))]}
        )

    def alone(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return evolved(0, key, group, [])

    def with_elites(epoch: int):
        def apply(key: tuple, group: pd.DataFrame, elites: pd.DataFrame) -> pd.DataFrame:
            return evolved(epoch, key, group, list(elites["genome"]))

        return apply

    islands = partial.groupBy("shard", "island")
    best = islands.applyInPandas(alone, individual)
    for epoch in range(1, EPOCHS):
        own = store(best, "islands")
        elites = own.unionByName(own.withColumn("island", (F.col("island") + 1) % ISLANDS))
        best = islands.cogroup(elites.groupBy("shard", "island")).applyInPandas(with_elites(epoch), individual)
    winners = best.groupBy("shard").agg(F.min_by("genome", F.struct("sequences", "island")).alias("genome"))

    def place(key: tuple, group: pd.DataFrame, winner: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row", ignore_index=True)
        short = (group["length"] < tokens).to_numpy()
        number = np.empty(len(group), dtype=np.int64)
        used = 0
        if short.any():
            number[short] = np.frombuffer(winner["genome"].iloc[0], dtype="<i4")
            used = int(number[short].max()) + 1
        number[~short] = used + np.arange((~short).sum())
        group["sequence_id"] = (int(key[0]) << 32) + number
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group[["_row", "sequence_id", "offset"]]

    placed = items.groupBy("shard").cogroup(winners.groupBy("shard")).applyInPandas(place, "_row long, sequence_id long, offset long")
    # Broadcasting the places would only ever suit small inputs.
    return stored.join(placed.hint("merge"), "_row").drop("_row")


def pack_documents(docs: DataFrame, ranks_path: str, tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize documents and pack them: `token_pieces`, then `pack_pieces`."""
    return pack_pieces(token_pieces(docs, ranks_path, tokens), tokens)

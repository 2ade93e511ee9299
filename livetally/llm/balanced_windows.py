"""Packing of tokenized documents into equal training windows by largest differencing.

Every task streams through its documents and closes a block whenever enough tokens
have gathered. A block's pieces are spread over its windows by multiway differencing:
each piece starts as a partition of its own, and the two partitions whose windows differ
most are merged again and again, the fullest windows of one with the emptiest of the
other, until one partition with near-equal windows is left. The little that exceeds a
window's capacity is cut off and fills the windows that have room; what fits in no
window of the block waits for the next one, and at the end opens further windows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from livetally.llm.tokens import encoder

WINDOW_TOKENS = 2048
END_OF_DOCUMENT = 1
BLOCK_WINDOWS = 64

PLACED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
PLACED_FIELDS = pa.schema(
    [(name, pa.binary() if kind == "binary" else pa.int64()) for name, kind in map(str.split, PLACED.split(", "))]
)


class Piece(NamedTuple):
    """Consecutive token ids of a document of ``doc_tokens`` ids, the first of them at ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def spread(lengths: list[int], windows: int) -> np.ndarray:
    """Deal items out to ``windows`` windows with near-equal sums; returns each item's window."""
    # A partition is its windows' sums in rising order, less the smallest, and how it was made:
    # the item, or both parts and the order in which the merged sums were sorted.
    heap = [(-length, item, None, item) for item, length in enumerate(lengths)]
    heapq.heapify(heap)

    def sums_of(entry: tuple) -> np.ndarray:
        if entry[2] is not None:
            return entry[2]
        sums = np.zeros(windows, dtype=np.int64)
        sums[-1] = -entry[0]
        return sums

    made = len(lengths)
    while len(heap) > 1:
        one, other = heapq.heappop(heap), heapq.heappop(heap)
        sums = sums_of(one) + sums_of(other)[::-1]
        order = np.argsort(sums, kind="stable")
        sums = sums[order] - sums[order[0]]
        heapq.heappush(heap, (-int(sums[-1]), made, sums, (one[3], other[3], order.astype(np.int32))))
        made += 1
    window = np.zeros(len(lengths), dtype=np.int64)
    open_parts = [(heap[0][3], np.arange(windows))] if heap else []
    while open_parts:
        part, numbers = open_parts.pop()
        if isinstance(part, int):
            window[part] = numbers[-1]
            continue
        one, other, order = part
        merged = np.empty(windows, dtype=np.int64)
        merged[order] = numbers
        open_parts += [(one, merged), (other, merged[::-1])]
    return window


def fill(window: list[Piece], room: int, waiting: list[Piece]) -> None:
    """Move waiting pieces into a window until its room is used up, cutting the last one."""
    while room and waiting:
        piece = waiting.pop()
        if len(piece.ids) > room:
            piece, tail = piece.cut(room)
            waiting.append(tail)
        window.append(piece)
        room -= len(piece.ids)


def full_windows(pieces: list[Piece], tokens: int) -> tuple[list[list[Piece]], list[Piece]]:
    """As many full windows as the pieces give, and the pieces left over."""
    lengths = [len(piece.ids) for piece in pieces]
    count = sum(lengths) // tokens
    windows: list[list[Piece]] = [[] for _ in range(count)]
    if not count:
        return windows, pieces
    room, waiting = [tokens] * count, []
    for piece, number in zip(pieces, spread(lengths, count).tolist(), strict=True):
        if len(piece.ids) > room[number]:
            piece, excess = piece.cut(room[number])
            waiting.append(excess)
        if len(piece.ids):
            windows[number].append(piece)
            room[number] -= len(piece.ids)
    for window, free in zip(windows, room, strict=True):
        fill(window, free, waiting)
    return windows, waiting


def last_windows(pieces: list[Piece]) -> list[list[Piece]]:
    """Windows for pieces that fill none: their lengths are powers of two, which need no padding."""
    left, windows = sum(len(piece.ids) for piece in pieces), []
    while left:
        size = 1 << (left.bit_length() - 1)
        windows.append([])
        fill(windows[-1], size, pieces)
        left -= size
    return windows


def pack_evenly(docs: DataFrame, ranks_path: str, tokens: int = WINDOW_TOKENS, block_windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Tokenize documents and pack them into windows of ``tokens`` token ids without padding.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored. A null text counts as
    empty, and an empty one is the end mark alone. Repeated rows and rows without a
    doc_id are documents of their own. Documents may be cut anywhere. All windows are
    full but for a few at the end of each task, whose lengths are powers of two.

    Returns a row for each piece: doc_id, start (ids of its document before it), length,
    ids (binary, little-endian unsigned 32-bit), doc_tokens (ids of the whole document),
    sequence_id, and offset, where the pieces of a sequence follow each other from 0
    without gaps. An empty table gives no rows. ``ranks_path`` is the rank file of a
    byte-level vocabulary and must be readable on every executor.

    Nothing is shuffled or stored: a task holds one block of about ``block_windows``
    windows, and a lost one is repeated from its own input.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks_path).ids
        number = TaskContext.get().partitionId() << 40

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal number
            placed = []
            for window in windows:
                offset = 0
                for piece in window:
                    length = len(piece.ids)
                    placed.append((piece.doc_id, piece.start, length, piece.ids.tobytes(), piece.doc_tokens, number, offset))
                    offset += length
                number += 1
            columns = zip(*placed, strict=True) if placed else [[]] * len(PLACED_FIELDS)
            return pa.record_batch([pa.array(column, kind) for column, kind in zip(columns, PLACED_FIELDS.types, strict=True)], schema=PLACED_FIELDS)

        waiting: list[Piece] = []
        gathered = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encode(text.as_py(), END_OF_DOCUMENT)
                piece = Piece(doc_id.as_py(), len(ids), 0, ids)
                while len(piece.ids) >= tokens:  # long documents fill windows of their own
                    whole = []
                    while len(piece.ids) >= tokens and len(whole) < block_windows:
                        head, piece = piece.cut(tokens)
                        whole.append([head])
                    yield rows(whole)
                if len(piece.ids):
                    waiting.append(piece)
                    gathered += len(piece.ids)
                if gathered >= block_windows * tokens:
                    windows, waiting = full_windows(waiting, tokens)
                    gathered = sum(len(piece.ids) for piece in waiting)
                    yield rows(windows)
        windows, waiting = full_windows(waiting, tokens)
        yield rows(windows + last_windows(waiting))

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PLACED)

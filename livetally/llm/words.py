"""Words of many texts at once as numpy arrays, with a hash for each word.

A word is a run of ASCII letters and digits and of characters beyond ASCII; A-Z are
lower-cased. Texts are taken in groups of bounded size, so memory does not grow
with a batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

GROUP_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15 | 1  # any odd number has an inverse modulo 2**64
MIX = np.uint64(0xBF58476D1CE4E5B9)

IS_WORD = np.zeros(256, dtype=bool)
IS_WORD[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True
IS_WORD[128:] = True


def mix(hashes: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all their bits."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * MIX
    return hashes ^ (hashes >> np.uint64(29))


@lru_cache(maxsize=1)
def _powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of BASE and of its inverse, modulo 2**64."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(count, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.cumprod(steps, dtype=np.uint64))
    return both[0], both[1]


def _hash_words(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word that depends on its bytes only."""
    hashes = np.empty(len(start), dtype=np.uint64)
    done = 0
    while done < len(start):
        low = start[done]
        upto = max(done + 1, int(np.searchsorted(end, low + GROUP_BYTES, side="right")))
        size = int(end[upto - 1] - low)
        powers, inverses = _powers(max(GROUP_BYTES, 1 << size.bit_length()) + 1)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum((data[low : low + size].astype(np.uint64) + np.uint64(1)) * powers[:size], out=sums[1:])
        first, last = start[done:upto] - low, end[done:upto] - low
        hashes[done:upto] = (sums[last] - sums[first]) * inverses[first]
        done = upto
    return mix(hashes + (end - start).astype(np.uint64))


@dataclass
class Words:
    """The words of some texts in order. ``text`` says which text each belongs to and
    ``first`` where each text's words begin (with one more entry at the end)."""

    data: bytes
    start: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    text: np.ndarray
    first: np.ndarray

    def list(self, low: int, high: int) -> list[str]:
        """Words low to high (exclusive) as strings."""
        return [self.data[s:e].decode("utf-8", "replace") for s, e in zip(self.start[low:high].tolist(), self.end[low:high].tolist(), strict=True)]


def words_of(texts: list[str | None]) -> Words:
    """The words of texts; a null text has none."""
    encoded = [(text or "").encode("utf-8", "surrogatepass") for text in texts]
    data = b"\n".join([*encoded, b""]).lower()
    raw = np.frombuffer(data, dtype=np.uint8)
    edges = np.diff(IS_WORD[raw].astype(np.int8), prepend=np.int8(0), append=np.int8(0))
    start, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    begins = np.cumsum([0, *(len(text) + 1 for text in encoded)])
    first = np.searchsorted(start, begins)
    return Words(data, start, end, _hash_words(raw, start, end), np.repeat(np.arange(len(texts)), np.diff(first)), first)


def text_groups(texts: pa.Array) -> Iterator[tuple[int, list[str | None]]]:
    """Texts in groups of about GROUP_BYTES, each with the number of its first row."""
    group, low, size = [], 0, 0
    for row, text in enumerate(texts):
        text = text.as_py()
        if group and size + len(text or "") > GROUP_BYTES:
            yield low, group
            group, low, size = [], row, 0
        group.append(text)
        size += len(text or "") + 1
    if group:
        yield low, group


def gram_hashes(words: Words, count: int) -> np.ndarray:
    """Hash of the ``count`` words from each word on; the largest number where the text ends before."""
    total = len(words.hashes)
    grams = np.full(total, np.iinfo(np.uint64).max, dtype=np.uint64)
    if total < count:
        return grams
    rolling = np.zeros(total - count + 1, dtype=np.uint64)
    for k in range(count):
        rolling = rolling * np.uint64(BASE) + words.hashes[k : total - count + 1 + k]
    inside = words.text[: total - count + 1] == words.text[count - 1 :]
    grams[: total - count + 1][inside] = mix(rolling[inside] + np.uint64(count)) >> np.uint64(1)
    return grams


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """Least or largest of each ``width`` neighbouring values (``pick`` is np.minimum or np.maximum)."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = pick(values[:-step], values[step:]) if len(values) > step else values[:0]
        reach += step
    return values

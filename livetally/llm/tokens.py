"""Token ids of texts of any length in a byte-level vocabulary."""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np

# How the vocabulary splits text before merging, and its one special token.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL_TOKENS = {"<|endoftext|>": 50256}

# The split pattern looks ahead after white space, which fails on runs of about a million characters.
LONG_BLANKS = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")


class Encoder:
    """Encodes texts; long runs of white space are taken out first and merged as what they are, one piece."""

    def __init__(self, ranks_path: str) -> None:
        import tiktoken

        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.words = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=SPECIAL_TOKENS)
        self.piece = tiktoken.Encoding("piece", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def _plain(self, text: str) -> list[int]:
        return self.words.encode(text, allowed_special="all") if "<|" in text else self.words.encode_ordinary(text)

    def ids(self, text: str | None, end: int) -> np.ndarray:
        """Token ids of a text as little-endian unsigned 32-bit numbers, closed by ``end``; null counts as empty."""
        text, ids, done = text or "", [], 0
        if len(text) >= 100_000:
            for run in LONG_BLANKS.finditer(text):
                # The last blank of a run belongs to the word after it.
                stop = run.end() - (run.end() < len(text))
                ids += self._plain(text[done : run.start()]) + self.piece.encode_ordinary(text[run.start() : stop])
                done = stop
        ids += self._plain(text[done:])
        ids.append(end)
        return np.array(ids, dtype="<u4")


@lru_cache(maxsize=1)
def encoder(ranks_path: str) -> Encoder:
    """The encoder of a rank file, kept by each Python process."""
    return Encoder(ranks_path)

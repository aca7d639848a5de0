"""The lattice of vocabulary pieces over batches of words.

The words of a batch are a matrix of code points, the longest first. A
substring is looked up by a rolling hash, for every word at once that is long
enough to have it. Single long words are walked through one character at a
time instead, as a batch of one gains nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BASE = np.uint64(0x100000001B3)
# Words with more characters are not handled in batches.
LONG_WORD = 40


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


class PieceIndex:
    """Finds which piece, if any, each substring of a batch of words is."""

    def __init__(self, pieces: list[str]):
        self.longest = max(map(len, pieces), default=1)
        found = []
        for piece in pieces:
            value = 0
            for char in piece:
                value = (value * int(BASE) + ord(char) + 1) % 2**64
            found.append(value)
        hashes = _mixed(np.array(found, np.uint64))
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.none = len(pieces)
        # most substrings are no piece: a bitmap of hash ends says so at once
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[hashes >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which rolling hashes are pieces, and their numbers."""
        hashes = _mixed(hashes)
        hit = np.flatnonzero(self.maybe[hashes >> np.uint64(42)])
        hashes = hashes[hit]
        at = np.minimum(np.searchsorted(self.hashes, hashes), self.none - 1)
        same = self.hashes[at] == hashes
        return hit[same], self.order[at[same]]

    def edges(self, codes: np.ndarray, sizes: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """Yield ``(start, end, words, piece numbers)`` for the substrings of
        the words in ``codes`` that are pieces, by rising end. Single characters
        always have an edge, numbered ``none`` if they are no piece."""
        rolling = []
        for end in range(1, codes.shape[1] + 1):
            long_enough = np.searchsorted(-sizes, -end, "right")
            letters = codes[:long_enough, end - 1] + np.uint64(1)
            rolling.append(np.zeros(long_enough, np.uint64))
            for start in range(max(0, end - self.longest), end):
                rolling[start] = rolling[start][:long_enough] * BASE + letters
                hit, pieces = self.find(rolling[start])
                if start == end - 1:
                    every = np.full(long_enough, self.none)
                    every[hit] = pieces
                    hit, pieces = np.arange(long_enough), every
                yield start, end, hit, pieces


def word_batches(words: list[str], chars: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield positions, code point matrices and lengths of all words of at
    most ``LONG_WORD`` characters, longest first, ``chars`` cells at a time."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = np.argsort(-lengths, kind="stable")
    first = int((lengths > LONG_WORD).sum())
    while first < len(words):
        width = max(1, int(lengths[order[first]]))
        at = order[first : first + max(1, chars // width)]
        text = "".join([words[i].ljust(width, "\0") for i in at])
        yield at, np.frombuffer(text.encode("utf-32-le"), np.uint32).reshape(len(at), -1).astype(np.uint64), lengths[at]
        first += len(at)

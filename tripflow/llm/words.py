"""Words of a text as 64-bit hashes, and a memo of values per distinct word.

A word is a run of characters other than space and U+0009 to U+000D. These
are exactly the bytes at which ``bytes.split()`` cuts, so texts are split as
UTF-8.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

# Characters handled together: bounds what a task holds besides its batch.
SLICE_CHARS = 1 << 19


def word_hashes(data: bytes) -> np.ndarray:
    """Hash of every word of ``data``, in order."""
    return np.fromiter(map(xxh3_64_intdigest, data.split()), np.uint64)


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """One well-mixed hash for every ``size`` consecutive words."""
    count = len(hashes) - size + 1
    if count < 1:
        return np.empty(0, np.uint64)
    mixed = hashes[:count].copy()
    for k in range(1, size):
        mixed ^= mixed >> np.uint64(29)
        mixed *= np.uint64(0x9E3779B97F4A7C15)
        mixed += hashes[k : k + count]
    mixed ^= mixed >> np.uint64(32)
    mixed *= np.uint64(0xD6E8FEB86659FD93)
    return mixed ^ (mixed >> np.uint64(32))


def slices(texts: Iterable[str | None], chars: int = SLICE_CHARS) -> Iterator[list[str]]:
    """Cut a column of texts into lists of about ``chars`` characters; null
    becomes the empty text. At its end, freed memory goes back to the system:
    Python workers outlive their stage, and the next one may need it."""
    part, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        part.append(text)
        size += len(text)
        if size >= chars:
            yield part
            part, size = [], 0
    if part:
        yield part
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


class WordMemo:
    """Values of distinct words, computed in batches and remembered.

    ``compute`` maps a list of words to an array with one row per word. Past
    ``limit`` words the memo starts anew, so its memory stays bounded.
    """

    def __init__(self, compute: Callable[[list[str]], np.ndarray], limit: int = 100_000):
        self.compute, self.limit = compute, limit
        self.rows: dict[str, int] = {}
        self.values: np.ndarray | None = None

    def learn(self, texts: list[list[str]]) -> None:
        """Make sure every word of ``texts`` has a value."""
        words = set().union(*texts)
        fresh = list(words - self.rows.keys())
        if self.values is None or len(self.rows) + len(fresh) > len(self.values):
            self.rows, fresh = {}, list(words)
            self.values = None
        found = self.compute(fresh)
        if self.values is None:
            self.values = np.empty((max(self.limit, len(fresh)), *found.shape[1:]), found.dtype)
        start = len(self.rows)
        self.values[start : start + len(fresh)] = found
        self.rows.update(zip(fresh, range(start, start + len(fresh))))

    def of(self, words: list[str]) -> np.ndarray:
        """Values of learned words, one row per word."""
        return self.values[np.fromiter(map(self.rows.__getitem__, words), np.int64, len(words))]

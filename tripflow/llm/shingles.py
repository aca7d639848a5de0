"""Sets of word shingles, and how they are compared."""

from __future__ import annotations

import numpy as np

from tripflow.llm.words import word_hashes, windows

SHINGLE_WORDS = 5
# Two sets are alike when 100 * |intersection| >= PERCENT * |union|.
PERCENT = 75


def shingles(text: str | None) -> np.ndarray:
    """Distinct hashes of the five-word shingles of a text, A-Z lower-cased.

    A text with fewer words is one shingle; one without words has none.
    """
    words = word_hashes((text or "").encode().lower())
    if 0 < len(words) < SHINGLE_WORDS:
        return windows(np.r_[np.uint64(len(words)), words], len(words) + 1)
    return np.unique(windows(words, SHINGLE_WORDS))


def alike(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sets are similar enough to link; empty sets never are."""
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both > 0 and 100 * both >= PERCENT * (len(a) + len(b) - both)


def outline(items: np.ndarray) -> bytes:
    """How many shingles fall in each part of the hash range, up to 255, with
    about two shingles to a part."""
    parts = 1 << max(len(items) // 2, 1).bit_length()
    return np.minimum(np.bincount((items % np.uint64(parts)).astype(np.int64), minlength=parts), 255).astype(np.uint8).tobytes()


def may_be_alike(size_a: int, outline_a: bytes, size_b: int, outline_b: bytes) -> bool:
    """Whether two sets can be similar enough by their outlines: they have no
    more in common than the smaller count in every part."""
    a, b = (np.frombuffer(x, np.uint8).astype(np.int64) for x in (outline_a, outline_b))
    if max(a.max(), b.max()) == 255:
        return True
    parts = min(len(a), len(b))
    both = np.minimum(a.reshape(-1, parts).sum(axis=0), b.reshape(-1, parts).sum(axis=0)).sum()
    return 100 * both >= PERCENT * (size_a + size_b - both)

"""Counts the tokens of texts under a byte-fallback BPE piece vocabulary.

Distinct pre-tokens (a word with the space before it) are held together as
one ragged numpy array of symbols. Each round finds every sequence's
lowest-rank pair and applies all of them at once; the symbols that survive
the last round are the tokens.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.storage import read
from tripflow.llm.vocabulary import SPACE, Vocabulary, load_vocabulary
from tripflow.llm.words import WordMemo, slices

TOKEN_LIMIT = 4096
NO_PAIR = np.iinfo(np.int64).max


class MergeTable:
    """Which adjacent symbols merge, in what order, and into what."""

    def __init__(self, vocabulary: Vocabulary):
        pieces = vocabulary.pieces
        order = np.unique(-np.array(vocabulary.scores), return_inverse=True)[1]
        ids = dict(zip(pieces, range(len(pieces))))
        for char in sorted({c for piece in pieces for c in piece} - ids.keys()):
            ids[char] = len(ids)
        self.base = len(ids) + 1
        self.unknown = len(ids)
        chars = {c: i for c, i in ids.items() if len(c) == 1}
        self.symbol = np.full(sys.maxunicode + 1, self.unknown, np.int32)
        self.symbol[[ord(c) for c in chars]] = list(chars.values())
        self.n_bytes = {i: len(c.encode()) for c, i in chars.items()}
        pairs, inside = {}, set()
        for piece, rank in zip(pieces, order):
            for cut in range(1, len(piece)):
                left, right = ids.get(piece[:cut]), ids.get(piece[cut:])
                if left is not None and right is not None:
                    pairs[left * self.base + right] = (int(rank), ids[piece])
                inside.add(ids[piece[cut - 1]] * self.base + ids[piece[cut]])
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks, self.merged = (np.array([pairs[k][i] for k in self.keys.tolist()], np.int64) for i in (0, 1))
        self.inside = np.array(sorted(inside), np.int64)
        # A merged symbol that can merge on at the same rank or a lower one
        # must do so before its next occurrence is merged.
        self.hasty = np.zeros(self.base, bool)
        own = np.full(self.base, -1, np.int64)
        own[[ids[p] for p in pieces]] = order
        for side in (self.keys // self.base, self.keys % self.base):
            self.hasty[side[self.ranks <= own[side]]] = True
        self.listed = np.zeros(self.base, bool)
        self.listed[: len(pieces)] = True

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of each pair; ``NO_PAIR`` where none is listed."""
        wanted = left * self.base + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], NO_PAIR), self.merged[at]

    def count(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = "".join(words)
        symbols = self.symbol[np.frombuffer(text.encode("utf-32-le"), np.uint32)].astype(np.int64)
        word = np.repeat(np.arange(len(words)), lengths)
        # characters outside the vocabulary are spelled in bytes
        extra = np.fromiter((len(text[i].encode()) - 1 for i in np.flatnonzero(symbols == self.unknown)), np.int64)
        counts = np.bincount(word[symbols == self.unknown], extra, len(words))
        # no piece spans two characters that no piece holds side by side
        joint = symbols[:-1] * self.base + symbols[1:]
        at = np.minimum(np.searchsorted(self.inside, joint), len(self.inside) - 1)
        first = np.r_[True, (self.inside[at] != joint) | (word[1:] != word[:-1])][: len(symbols)]
        run = np.cumsum(first) - 1
        while len(symbols):
            ranks, merged = self.find(symbols[:-1], symbols[1:])
            ranks[run[1:] != run[:-1]] = NO_PAIR
            ranks = np.append(ranks, NO_PAIR)
            starts = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
            sizes = np.diff(np.r_[starts, len(run)])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), sizes)
            done = lowest == NO_PAIR
            if done.any():
                counts += np.bincount(word[done], minlength=len(words))
                for i in np.flatnonzero(done & ~self.listed[symbols] & (symbols != self.unknown)):
                    counts[word[i]] += self.n_bytes[int(symbols[i])] - 1
                keep = ~done
                symbols, word, run = symbols[keep], word[keep], run[keep]
                ranks, merged, lowest = ranks[keep], np.append(merged, 0)[keep], lowest[keep]
                if not len(symbols):
                    break
            hit = np.flatnonzero(ranks == lowest)
            # of neighbouring hits every second one overlaps its predecessor
            new = np.r_[True, np.diff(hit) > 1]
            hit = hit[(np.arange(len(hit)) - np.maximum.accumulate(np.where(new, np.arange(len(hit)), 0))) % 2 == 0]
            leads = np.r_[True, run[hit[1:]] != run[hit[:-1]]]
            hit = hit[leads | ~self.hasty[merged[hit]]]
            symbols[hit] = merged[hit]
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            symbols, word, run = symbols[keep], word[keep], run[keep]
        return counts.astype(np.int64)


def splitter(vocabulary: Vocabulary):
    """Function that cuts a text into pre-tokens no piece reaches across.

    A run of spaces merges from the left into the longest piece of spaces, so
    longer runs are cut there.
    """
    spaces = max((len(p) for p in vocabulary.pieces if not p.strip(SPACE)), default=1)
    assert not any(SPACE in p.lstrip(SPACE) for p in vocabulary.pieces), "pieces must not reach past a space"
    pattern = re.compile(f"{SPACE}{{{spaces}}}(?={SPACE})|{SPACE}*[^{SPACE}]+|{SPACE}+")

    def cut(text: str) -> list[str]:
        if not text:
            return []
        if "  " in text or text[0] == " " or text[-1] == " " or SPACE in text:
            return pattern.findall(SPACE + text.replace(" ", SPACE))
        return [SPACE + word for word in text.split(" ")]

    return cut


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Struct of ``n_bytes`` (UTF-8) and ``n_tokens`` of a text column.

    Null counts as the empty text, which has no tokens. Markers of special
    tokens inside a text are ordinary text.
    """

    @F.pandas_udf("n_bytes long, n_tokens long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memo, cut = WordMemo(MergeTable(vocabulary).count), splitter(vocabulary)
        for texts in batches:
            found = []
            for part in slices(texts):
                words = [cut(text) for text in part]
                memo.learn(words)
                found += [(len(t.encode()), int(memo.of(w).sum())) for t, w in zip(part, words)]
            yield pd.DataFrame(found, columns=["n_bytes", "n_tokens"])

    return count(text)


def document_token_counts(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than
    ``TOKEN_LIMIT`` tokens. ``model`` is the path of a piece vocabulary."""
    counted = read(spark, folder, "documents").select("doc_id", token_count("text", load_vocabulary(model)).alias("c"))
    return counted.select("doc_id", "c.n_bytes", "c.n_tokens", (F.col("c.n_tokens") > TOKEN_LIMIT).alias("over_limit"))

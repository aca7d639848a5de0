"""Judges documents by rules and by boosted trees over text statistics.

Fixed rules reject very short and very repetitive texts. The trees learn the
rest from labelled documents; they may be held to rise or fall with a chosen
statistic. A trained forest is a few flat numpy arrays, so scoring walks all
rows down one level at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from tripflow.llm.storage import read
from tripflow.llm.words import windows, word_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Labelled documents the trees are fitted on, chosen by a hash of their id.
TRAINING_ROWS = 20_000
# Documents below this probability of being good are rejected.
MIN_QUALITY = 0.3
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Shares the trees see, and whether quality may only rise (1) or fall (-1)
# with them (0: either).
SHARES = {
    "symbols_per_word": -1, "repeated_words": -1, "repeated_lines": -1, "word_length": 0, "distinct_words": 0,
    "capitals": 0, "digits": 0, "punctuation": 0, "words_per_line": 0, "lone_marks": -1, "line_ends": 0,
}


def statistics(text: str | None) -> list[float]:
    """``COUNTS`` and ``SHARES`` of a whole text; null has none of anything."""
    text = text or ""
    data = text.encode()
    bytes_seen = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    hashes = word_hashes(data)
    words = len(hashes)
    triples = windows(hashes, 3)
    _, kind, times = np.unique(triples, return_inverse=True, return_counts=True)
    again = np.zeros(words + 2, bool)
    if len(triples):
        twice = np.flatnonzero(times[kind] > 1)
        again[np.r_[twice, twice + 1, twice + 2]] = True
    lines = [line for line in text.split("\n") if line.encode().strip(SPACES)]
    chars = len(text) - int(bytes_seen[list(SPACES)].sum())
    symbols = int(bytes_seen[list(SYMBOLS)].sum())
    repeats, dup_lines = int(again.sum()), len(lines) - len(set(lines))
    per_word, per_line, per_char = max(words, 1), max(len(lines), 1), max(chars, 1)
    return [
        words, chars, symbols, dup_lines, repeats,
        symbols / per_word, repeats / per_word, dup_lines / per_line, chars / per_word, len(np.unique(hashes)) / per_word ** 0.8,
        bytes_seen[65:91].sum() / per_char, bytes_seen[48:58].sum() / per_char, bytes_seen[[33, 44, 46, 58, 59, 63]].sum() / per_word,
        words / per_line, sum(data.count(b" %c " % mark) for mark in SYMBOLS) / per_word, bytes_seen[10] / per_word,
    ]


@dataclass(frozen=True)
class Forest:
    """Complete binary trees of one depth, a row per tree; the children of
    node i are 2i + 1 and 2i + 2."""

    start: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def score(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        total = np.full(len(rows), self.start)
        at_row = np.arange(len(rows))
        inner = self.features.shape[1]
        for features, thresholds, leaves in zip(self.features, self.thresholds, self.leaves):
            node = np.zeros(len(rows), np.int64)
            while len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[at_row, features[node]] > thresholds[node])
            total += leaves[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_forest(rows: np.ndarray, labels: np.ndarray, directions: list[int], trees: int = 60, depth: int = 3,
               rate: float = 0.2, bins: int = 48, smoothing: float = 5.0) -> Forest:
    """Boost trees on the logistic loss over quantile bins.

    A split on a feature with a direction must order its children's values
    that way, and their descendants stay on their side of the midpoint.
    Without rows, or with one label only, every score is near that label's
    share.
    """
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    start = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    features, thresholds = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    if not 0 < labels.sum() < len(labels):
        return Forest(start, features, thresholds, leaves)
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) for column in rows.T]
    binned = [np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T)]
    total = np.full(len(rows), start)
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-total))
        slope, weight = labels - chance, chance * (1 - chance)
        node = np.zeros(len(rows), np.int64)
        bounds = {0: (-np.inf, np.inf)}
        for at in range(inner):
            here = np.flatnonzero(node == at)
            low, high = bounds[at]
            best, middle = 1e-6, 0.0
            sums, weights = slope[here].sum(), weight[here].sum()
            for f, direction in enumerate(directions):
                left = np.cumsum(np.bincount(binned[f][here], slope[here], len(cuts[f]) + 1))[:-1]
                left_weight = np.cumsum(np.bincount(binned[f][here], weight[here], len(cuts[f]) + 1))[:-1]
                if not len(left):
                    continue
                value = np.clip(left / (left_weight + smoothing), low, high)
                other = np.clip((sums - left) / (weights - left_weight + smoothing), low, high)
                gain = left * value + (sums - left) * other - sums**2 / (weights + smoothing)
                gain[(direction * (other - value) < 0) | (left_weight < 1) | (weights - left_weight < 1)] = 0
                if gain.max() > best:
                    pick = int(gain.argmax())
                    best, middle = gain[pick], (value[pick] + other[pick]) / 2
                    features[tree, at], thresholds[tree, at] = f, cuts[f][pick]
            direction = directions[features[tree, at]] if best > 1e-6 else 0
            bounds[2 * at + 1] = (low, middle) if direction > 0 else (middle, high) if direction < 0 else (low, high)
            bounds[2 * at + 2] = (middle, high) if direction > 0 else (low, middle) if direction < 0 else (low, high)
            node[here] = 2 * at + 1 + (rows[here, features[tree, at]] > thresholds[tree, at])
        leaf = node - inner
        values = np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, weight, inner + 1) + smoothing)
        leaves[tree] = rate * np.clip(values, *np.array([bounds[inner + i] for i in range(inner + 1)]).T)
        total += leaves[tree][leaf]
    return Forest(start, features, thresholds, leaves)


@F.pandas_udf(ArrayType(DoubleType()))
def text_statistics(texts: pd.Series) -> pd.Series:
    """``statistics`` of every text."""
    return pd.Series([statistics(text) for text in texts], dtype=object)


def train_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Forest:
    """Fit the trees on at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); other values and rows
    without a document are ignored.
    """
    chosen = labels.where("quality in (0, 1)").select("doc_id", "quality").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "quality", text_statistics("text").alias("x"))
    data = found.orderBy("doc_id", "x").toPandas()
    features = np.array(data["x"].tolist(), np.float64).reshape(len(data), len(COUNTS) + len(SHARES))[:, len(COUNTS):]
    return fit_forest(features, data["quality"].to_numpy(np.float64), list(SHARES.values()))


def quality(text: Column | str, forest: Forest, min_quality: float = MIN_QUALITY) -> Column:
    """Struct of the counts, ``base_failed``, ``quality`` (0 to 1) and
    ``kept`` of a text column. Null and empty texts fail the base rules."""

    @F.pandas_udf(", ".join(f"{c} long" for c in COUNTS) + ", base_failed boolean, quality double, kept boolean")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = np.array([statistics(text) for text in texts], np.float64).reshape(len(texts), -1)
            out = pd.DataFrame(rows[:, : len(COUNTS)].astype(np.int64), columns=COUNTS)
            out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_PERCENT * out["n_words"])
            out["quality"] = forest.score(rows[:, len(COUNTS):])
            out["kept"] = ~out["base_failed"] & (out["quality"] >= min_quality)
            yield out

    return judge.asNondeterministic()(text)  # so that a filter on the verdict doesn't repeat the work


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, rule outcome and verdict of every document."""
    docs = read(spark, folder, "documents")
    forest = train_quality(docs, read(spark, folder, "labels"))
    return docs.select("doc_id", quality("text", forest).alias("q")).select("doc_id", "q.*")

"""Scores toxicity with a linear classifier over character n-grams.

A text is the set of n-grams of its words. Each n-gram's feature is its
log-count ratio between toxic and other training texts (as in naive Bayes),
and a logistic regression weighs the scaled features.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.storage import read
from tripflow.llm.words import slices

SIZES = (3, 4, 5)
# N-grams are told apart by this many bits of a hash.
BITS = 18
# Labelled documents the classifier is fitted on, chosen by a hash of the id.
TRAINING_ROWS = 6000
THRESHOLD = 0.3
PARTS = 8
HOLD_OUT = (4, 2)


def ngrams(text: str | None) -> np.ndarray:
    """Distinct hashed n-grams of a whole lower-cased text, white space read
    as one space; null has those of the empty text."""
    codes = np.frombuffer(f" {' '.join((text or '').lower().split())} ".encode("utf-32-le"), np.uint32).astype(np.uint64)
    seen = np.zeros(1 << BITS, bool)
    rolling = codes
    for size in range(2, max(SIZES) + 1):
        rolling = rolling[:-1] * np.uint64(0x9E3779B97F4A7C15) + codes[size - 1 :]
        if size in SIZES:
            mixed = (rolling ^ (rolling >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            seen[mixed >> np.uint64(64 - BITS)] = True
    return np.flatnonzero(seen).astype(np.int32)


def fit_weights(items: np.ndarray, sizes: np.ndarray, labels: np.ndarray, passes: int = 20, penalty: float = 1e-5) -> np.ndarray:
    """Weights of all n-grams, then the intercept.

    ``items`` holds the n-grams of all texts in turn, ``sizes`` how many each
    has. With one label only, the weights are zero and the intercept follows
    the label's share.
    """
    weights = np.zeros((1 << BITS) + 1)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    weights[-1] = np.log(share / (1 - share))
    if not 0 < labels.sum() < len(labels):
        return weights
    row = np.repeat(np.arange(len(sizes)), sizes)
    toxic = np.bincount(items, labels[row], 1 << BITS) + 1
    other = np.bincount(items, 1 - labels[row], 1 << BITS) + 1
    ratios = np.log(toxic / (labels.sum() + 2)) - np.log(other / ((1 - labels).sum() + 2))
    part = np.random.default_rng(0).permutation(len(sizes)) % PARTS
    parts = []
    for k in range(PARTS):
        at = part[row] == k
        own = np.flatnonzero(part == k)
        parts.append((items[at], np.searchsorted(own, row[at]), ratios[items[at]] / np.sqrt(sizes)[row[at]], labels[own]))
    slope, speed = np.zeros_like(weights), np.zeros_like(weights)
    for step in range(1, PARTS * passes + 1):  # Adam, a part of the sample at a time
        items, row, scale, wanted = parts[step % PARTS]
        margin = np.bincount(row, scale * weights[items], len(wanted)) + weights[-1]
        error = 1 / (1 + np.exp(-margin)) - wanted
        gradient = np.append(np.bincount(items, scale * error[row], 1 << BITS), error.sum()) / max(len(wanted), 1)
        gradient[:-1] += penalty * weights[:-1]
        slope, speed = 0.9 * slope + 0.1 * gradient, 0.99 * speed + 0.01 * gradient**2
        weights -= 0.05 * slope / (1 - 0.9**step) / (np.sqrt(speed / (1 - 0.99**step)) + 1e-8)
    return np.append(weights[:-1] * ratios, weights[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Fit the classifier on at most ``rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); other values and rows
    without a document are ignored. One task fits the bounded sample and the
    driver gets the weights.
    """
    chosen = labels.where("toxic in (0, 1)").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "toxic": batch["toxic"], "items": [ngrams(text).tobytes() for text in batch["text"]]})

    def fit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = [batch for batch in batches if len(batch)]
        if rows:
            data = pd.concat(rows).sort_values(["doc_id", "items"])
            items = np.frombuffer(b"".join(data["items"]), np.int32)
            sizes = data["items"].map(len).to_numpy() // 4
            yield pd.DataFrame({"weights": [fit_weights(items, sizes, data["toxic"].to_numpy(np.float64)).tobytes()]})

    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "toxic", "text")
    found = found.mapInPandas(describe, "doc_id long, toxic int, items binary").repartition(1)
    row = found.mapInPandas(fit, "weights binary").first()
    return np.frombuffer(row["weights"]) if row else fit_weights(*np.zeros((2, 0), np.int64), np.zeros(0))


def toxicity(text: Column | str, weights: np.ndarray) -> Column:
    """Probability, 0 to 1, that a text is toxic. Null and empty texts get a
    score too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            margins = []
            for part in slices(texts):
                for text in part:
                    items = ngrams(text)
                    margins.append(weights[items].sum() / np.sqrt(max(len(items), 1)) + weights[-1])
            yield pd.Series(1 / (1 + np.exp(-np.array(margins, np.float64))))

    return score(text)


def held_out() -> Column:
    """Whether a document is kept out of training."""
    parts, one = HOLD_OUT
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == one


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by labels of those not held out."""
    docs = read(spark, folder, "documents")
    weights = train_toxicity(docs, read(spark, folder, "labels").where(~held_out()))
    scored = docs.select("doc_id", held_out().alias("held_out"), toxicity("text", weights).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= THRESHOLD, 1).otherwise(0))

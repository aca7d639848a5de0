"""Names the language of a text by unigram models over vocabulary pieces.

Each language gives every piece of one fixed vocabulary a probability. The
probability of a word is the sum over all ways to cut it into pieces, which
a forward pass over the piece lattice adds up. The piece probabilities are
fitted by expectation maximisation on documents of known language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.lattice import LONG_WORD, PieceIndex, word_batches
from tripflow.llm.storage import read, stored
from tripflow.llm.vocabulary import SPACE, Vocabulary, load_vocabulary
from tripflow.llm.words import WordMemo, slices

UNDETERMINED = "und"
# Documents per language the models are fitted on, chosen by a hash of the id.
TRAINING_ROWS = 1500
ROUNDS = 3
# Probability of a character that no piece covers.
UNSEEN = 1e-7
HOLD_OUT = 5


@dataclass(frozen=True)
class LanguageModels:
    """Languages and their piece probabilities, a row per piece and a last
    row of zeros for what is no piece."""

    languages: list[str]
    pieces: list[str]
    chances: np.ndarray


def marked_words(text: str) -> list[str]:
    """Words of a lower-cased text, each after the mark of its space."""
    return [SPACE + word for word in text.lower().split()]


def runs(words: list[str]) -> list[str]:
    """Words to learn from, long ones in runs that batches can hold."""
    return [word[i : i + LONG_WORD] for word in words for i in range(0, len(word), LONG_WORD)]


def forward(index: PieceIndex, codes: np.ndarray, sizes: np.ndarray, chances: np.ndarray, edges: list | None = None) -> np.ndarray:
    """Probability of each word's beginnings, over all segmentations, by
    end, word and language. ``edges`` collects the lattice's edges."""
    total = np.zeros((codes.shape[1] + 1, len(codes), chances.shape[1]))
    total[0] = 1
    for start, end, hit, pieces in index.edges(codes, sizes):
        gain = chances[pieces]
        if start == end - 1:
            gain = np.maximum(gain, UNSEEN)
        total[end, hit] += total[start, hit] * gain
        if edges is not None:
            edges.append((start, end, hit, pieces, gain))
    return total


def long_word_likelihood(word: str, numbers: dict[str, int], longest: int, chances: np.ndarray) -> np.ndarray:
    """Log-probability of a word of any length in each language. Only the
    beginnings that the next piece can follow are held, scaled together."""
    total, scale = {0: np.ones(chances.shape[1])}, np.zeros(chances.shape[1])
    for end in range(1, len(word) + 1):
        now = np.zeros(chances.shape[1])
        for start in range(max(0, end - longest), end):
            piece = numbers.get(word[start:end], -1)
            if start == end - 1:
                now += total[start] * np.maximum(chances[piece], UNSEEN)
            elif piece >= 0:
                now += total[start] * chances[piece]
        total[end] = now
        total.pop(end - longest, None)
        if end % LONG_WORD == 0:
            most = np.max(list(total.values()), axis=0)
            scale += np.log(most)
            total = {place: chance / most for place, chance in total.items()}
    return np.log(total[len(word)]) + scale


def log_likelihoods(words: list[str], index: PieceIndex, numbers: dict[str, int], chances: np.ndarray) -> np.ndarray:
    """Log-probability of each word in each language."""
    out = np.zeros((len(words), chances.shape[1]))
    for at, codes, sizes in word_batches(words):
        out[at] = np.log(forward(index, codes, sizes, chances)[sizes, np.arange(len(at))])
    for i, word in enumerate(words):
        if len(word) > LONG_WORD:
            out[i] = long_word_likelihood(word, numbers, index.longest, chances)
    return out


def expected_pieces(words: list[str], times: np.ndarray, index: PieceIndex, chances: np.ndarray) -> np.ndarray:
    """How often each piece is expected in words that occur ``times``, under
    one language's ``chances``."""
    counts = np.zeros(index.none + 1)
    for at, codes, sizes in word_batches(words):
        edges: list = []
        total = forward(index, codes, sizes, chances, edges)
        after, each = np.zeros_like(total), np.arange(len(at))
        after[sizes, each] = (times[at] / total[sizes, each, 0])[:, None]
        for start, end, hit, pieces, gain in reversed(edges):
            share = gain * after[end, hit]
            counts += np.bincount(pieces, (total[start, hit] * share)[:, 0], index.none + 1)
            after[start, hit] += share
    return counts[:-1]


def train_languages(docs: DataFrame, vocabulary: Vocabulary, rows: int = TRAINING_ROWS, rounds: int = ROUNDS) -> LanguageModels:
    """Fit one unigram model per value of ``lang`` on about ``rows`` documents
    each; rows without text or language teach nothing.

    Each round sums expected piece counts on the executors; the driver gets
    one number per language and piece.
    """
    known = docs.where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in known.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    pieces = vocabulary.pieces
    chances = np.full((len(pieces) + 1, len(languages)), 1 / len(pieces))
    chances[-1] = 0
    if not languages:
        return LanguageModels(languages, pieces, chances)
    share = F.create_map(*[F.lit(x) for lang in languages for x in (lang, rows / sizes[lang])])
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = known.where(turn < share[F.col("lang")]).select("lang", "text")
    sample = stored(sample.repartition(4 * len(languages)), "language-sample")

    for _ in range(rounds):
        def expect(batches: Iterator[pd.DataFrame], chances: np.ndarray = chances) -> Iterator[pd.DataFrame]:
            index = PieceIndex(pieces)
            for batch in batches:
                for lang, texts in batch.groupby("lang")["text"]:
                    for part in slices(texts):
                        words, times = np.unique(runs([w for text in part for w in marked_words(text)]), return_counts=True)
                        column = languages.index(lang)
                        counts = expected_pieces(words.tolist(), times, index, chances[:, [column]])
                        used = np.flatnonzero(counts)
                        yield pd.DataFrame({"lang": column, "piece": used, "n": counts[used]})

        counts = np.full(chances.shape, 0.01)
        found = sample.mapInPandas(expect, "lang int, piece int, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
        counts[found["piece"], found["lang"]] += found["n"]
        counts[-1] = 0
        chances = counts / counts.sum(axis=0)
    return LanguageModels(languages, pieces, chances)


def language(text: Column | str, models: LanguageModels) -> Column:
    """Struct of ``lang_pred`` and ``score`` (its probability, 0 to 1) of a
    text column.

    A text that is null or has no letter is ``und`` with score 0, as is any
    text when no language was learned. Ties go to the first language by name.
    """

    @F.pandas_udf("lang_pred string, score double")
    def name(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        index = PieceIndex(models.pieces)
        numbers = {piece: i for i, piece in enumerate(models.pieces)}
        memo = WordMemo(lambda words: log_likelihoods(words, index, numbers, models.chances))
        for texts in batches:
            found = []
            for part in slices(texts):
                words = [marked_words(text) for text in part]
                memo.learn(words)
                for text, own in zip(part, words):
                    if not models.languages or not any(map(str.isalpha, text)):
                        found.append((UNDETERMINED, 0.0))
                        continue
                    likelihood = memo.of(own).sum(axis=0)
                    best = int(likelihood.argmax())
                    found.append((models.languages[best], float(1 / np.exp(likelihood - likelihood[best]).sum())))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return name.asNondeterministic()(text)  # so that a filter on the language doesn't repeat the work


def held_out() -> Column:
    """Whether a document is kept out of training."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % HOLD_OUT == 0


def document_languages(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Language of every document, by models of the documents that are not
    held out."""
    docs = read(spark, folder, "documents")
    models = train_languages(docs.where(~held_out()), load_vocabulary(model))
    return docs.select("doc_id", held_out().alias("held_out"), language("text", models).alias("l")).select("doc_id", "held_out", "l.*")

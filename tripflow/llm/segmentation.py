"""Encodes texts as vocabulary pieces, with the N best segmentations, and
decodes them again.

The best cut of every distinct word comes from a forward Viterbi pass over
the piece lattice. Further segmentations of a word come from an A-star search
backwards from its end: the forward scores are exact estimates of what is
left, so complete cuts are found best first. The N best segmentations of a
text differ from the best one only in the words whose second cut costs least.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.lattice import LONG_WORD, PieceIndex, word_batches
from tripflow.llm.storage import read
from tripflow.llm.vocabulary import SPACE, Vocabulary, load_vocabulary
from tripflow.llm.words import WordMemo, slices

N_BEST = 4
# Characters encoded together: the more, the larger the batches of new words.
ENCODED_CHARS = 1 << 20
ENCODED = (
    "ids array<int>, score double, alternatives array<struct<score:double,changes:array<struct<place:int,length:int,ids:array<int>>>>>, "
    "restored boolean"
)
ALTERNATIVES = pa.list_(pa.struct([
    ("score", pa.float64()), ("changes", pa.list_(pa.struct([("place", pa.int32()), ("length", pa.int32()), ("ids", pa.list_(pa.int32()))])))]))
START, LENGTH, SCORE, GAP, RESTORED = range(5)
RUNS = re.compile(" *[^ ]+| +")


class Segmenter:
    """Cuts words into pieces and joins pieces to text.

    Spaces are held as such, so a literal space mark in a text is an ordinary
    character. Characters that no piece holds are spelled in bytes. The score
    of a cut is the sum of its pieces' log-probabilities. Files that store the
    order of merges instead get them by Zipf's law from that order.
    """

    def __init__(self, vocabulary: Vocabulary):
        scores = np.array(vocabulary.scores)
        if (scores == np.round(scores)).all():
            ranks = np.argsort(np.argsort(-scores, kind="stable"), kind="stable")
            scores = -np.log(ranks + 2.0) - np.log(np.log(len(ranks) + 2.0))
        self.unknown = float(scores.min()) - 10
        pieces = [piece.replace(SPACE, " ") for piece in vocabulary.pieces]
        known = set(pieces)
        bytes_alone = [b for b in range(128) if chr(b) not in known]
        self.pieces = pieces + [chr(b) for b in bytes_alone]
        self.scores = np.append(np.r_[scores, np.full(len(bytes_alone), self.unknown)], -np.inf)
        self.ids = np.array(vocabulary.ids + [vocabulary.byte_ids[b] for b in bytes_alone] + [-1], np.int32)
        self.byte_ids = vocabulary.byte_ids
        self.index = PieceIndex(self.pieces)
        self.number = {piece: i for i, piece in enumerate(self.pieces)}
        self.spelling = [b""] * (max(vocabulary.ids + vocabulary.byte_ids) + 1)
        for piece, i in zip(pieces, vocabulary.ids):
            self.spelling[i] = piece.encode()
        for b, i in enumerate(vocabulary.byte_ids):
            self.spelling[i] = bytes([b])
        self.spelled_bytes = np.fromiter(map(len, self.spelling), np.int64, len(self.spelling))
        self.n_best = lru_cache(10_000)(self.search)

    def decode(self, ids: list[int]) -> str:
        """Text of a sequence of identifiers."""
        return self.spell(ids).decode("utf-8", "replace")[1:]

    def spell(self, ids: list[int]) -> bytes:
        """Bytes that a sequence of identifiers stands for."""
        return b"".join(map(self.spelling.__getitem__, ids))

    def spelled(self, text: str) -> list[int]:
        return [self.byte_ids[b] for b in text.encode()]

    def best(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Best cuts of words: all their identifiers in one array, and a row
        per word with START, LENGTH, SCORE, GAP (how much less the second-best
        cut scores, infinite if there is none) and RESTORED (whether decoding
        gives the word back)."""
        rows_of, flat, size_so_far = np.zeros((len(words), 5)), [np.empty(0, np.int32)], 0

        def keep(at: np.ndarray | list[int], ids: np.ndarray, lengths: np.ndarray) -> None:
            """Note the cuts of the words at ``at``, which lie one after the other in ``ids``."""
            nonlocal size_so_far
            own = [words[i] for i in at]
            ends = np.cumsum(lengths)
            sizes = np.r_[0, np.cumsum(self.spelled_bytes[ids])]
            same_bytes = self.spell(ids.tolist()) == "".join(own).encode()
            rows_of[at, START], rows_of[at, LENGTH] = size_so_far + ends - lengths, lengths
            rows_of[at, RESTORED] = same_bytes & (sizes[ends] - sizes[ends - lengths] == np.fromiter(map(len, map(str.encode, own)), np.int64, len(own)))
            flat.append(ids)
            size_so_far += len(ids)

        for at, codes, sizes in word_batches(words):
            width, every = codes.shape[1], np.arange(len(at))
            score, back = np.full((width + 1, len(at)), -np.inf), np.zeros((width + 1, len(at)), np.int64)
            piece = np.zeros((width + 1, len(at)), np.int64)
            score[0] = 0
            edges = []
            for start, end, hit, pieces in self.index.edges(codes, sizes):
                gain = self.scores[pieces]
                if start == end - 1:
                    gain = np.maximum(gain, self.unknown)
                edges.append((start, end, hit, gain))
                reached = score[start, hit] + gain
                better = reached > score[end, hit]
                hit = hit[better]
                score[end, hit], back[end, hit], piece[end, hit] = reached[better], start, pieces[better]
            place, on_path, steps = sizes.copy(), np.zeros((width + 1, len(at)), bool), []
            while place.any():
                on_path[place, every] = True
                found = np.where(place > 0, self.ids[piece[place, every]], -2)
                steps.append(np.where(found == -1, -2 - place, found))
                place = np.where(place > 0, back[place, every], 0)
            after, second = np.full((width + 1, len(at)), -np.inf), np.full(len(at), -np.inf)
            after[sizes, every] = 0
            for start, end, hit, gain in reversed(edges):
                through = gain + after[end, hit]
                after[start, hit] = np.maximum(after[start, hit], through)
                other = ~(on_path[end, hit] & (back[end, hit] == start))
                second[hit[other]] = np.maximum(second[hit[other]], through[other] + score[start, hit[other]])
            rows_of[at, SCORE] = score[sizes, every]
            rows_of[at, GAP] = np.maximum(score[sizes, every] - second, 0)
            found = np.array(steps[::-1], np.int32).reshape(-1, len(at)).T
            plain = found != -2
            ids, lengths = found[plain], plain.sum(axis=1)
            strange = np.flatnonzero(ids < -2)
            if len(strange):
                # characters that no piece holds give way to their bytes
                word = np.repeat(at, lengths)
                spelled = [self.spelled(words[word[i]][-3 - ids[i]]) for i in strange]
                times = np.ones(len(ids), np.int64)
                times[strange] = list(map(len, spelled))
                ends = np.r_[0, np.cumsum(times)]
                last = np.cumsum(lengths)
                ids, lengths = np.repeat(ids, times), ends[last] - ends[last - lengths]
                for i, own in zip(strange, spelled):
                    ids[ends[i] : ends[i + 1]] = own
            keep(at, ids, lengths)
        for i, word in enumerate(words):
            if len(word) > LONG_WORD:
                (score, ids), *second = self.search(word, 2)
                rows_of[i, SCORE], rows_of[i, GAP] = score, score - second[0][0] if second else np.inf
                keep([i], np.array(ids, np.int32), np.array([len(ids)]))
        return np.concatenate(flat), rows_of

    def into(self, word: str, end: int) -> Iterator[tuple[int, float]]:
        """Where pieces of a word that end at ``end`` start, and their scores."""
        for start in range(max(0, end - self.index.longest), end):
            i = self.number.get(word[start:end])
            if i is not None:
                yield start, float(self.scores[i])
            elif start == end - 1:
                yield start, self.unknown

    def search(self, word: str, count: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``count`` best cuts of a word, as (score, identifiers).

        A way is taken up with its best piece only, and its next best piece
        when that turn comes, so the agenda stays as short as the cuts are.
        Of equally good ways the newest goes first, straight to a whole cut.
        """
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[start] + gain for start, gain in self.into(word, end)))

        def way(place: int, score: float, rest: tuple | None, rank: int, choices: list) -> tuple:
            start, gain = choices[rank]
            return -round(best[start] + gain + score, 9), -next(turns), place, score, rest, rank, choices

        def choices(place: int) -> list[tuple[int, float]]:
            return sorted(self.into(word, place), key=lambda edge: best[edge[0]] + edge[1], reverse=True)

        turns = iter(range(1 << 62))
        found, agenda = [], [way(len(word), 0.0, None, 0, choices(len(word)))] if word else []
        while agenda and len(found) < count:
            _, _, place, score, rest, rank, own = heapq.heappop(agenda)
            if rank + 1 < len(own):
                heapq.heappush(agenda, way(place, score, rest, rank + 1, own))
            start, gain = own[rank]
            rest = (word[start:place], rest)
            if start:
                heapq.heappush(agenda, way(start, score + gain, rest, 0, choices(start)))
                continue
            ids: list[int] = []
            while rest:
                text, rest = rest
                i = self.number.get(text)
                ids.extend(self.spelled(text) if i is None else [int(self.ids[i])])
            found.append((score + gain, tuple(ids)))
        return found


def split_words(text: str) -> list[str]:
    """Words with the spaces before them; a text starts after a space."""
    if not text:
        return []
    if "  " in text or text[0] == " " or text[-1] == " ":
        return RUNS.findall(f" {text}")
    return [f" {word}" for word in text.split(" ")]


class CutMemo(WordMemo):
    """Remembers the best cuts of words, their identifiers in one array."""

    def __init__(self, segmenter: Segmenter, limit: int = 250_000):
        super().__init__(self._cut, limit)
        self.segmenter, self.flat, self.used = segmenter, np.empty(0, np.int32), 0

    def _cut(self, words: list[str]) -> np.ndarray:
        ids, rows = self.segmenter.best(words)
        if self.values is None:
            self.used = 0
        rows[:, START] += self.used
        if self.used + len(ids) > len(self.flat):
            self.flat = np.append(self.flat[: self.used], np.empty(self.used + 2 * len(ids), np.int32))
        self.flat[self.used : self.used + len(ids)] = ids
        self.used += len(ids)
        return rows

    def ids(self, cuts: np.ndarray) -> np.ndarray:
        """Identifiers of a sequence of cuts."""
        lengths = cuts[:, LENGTH].astype(np.int64)
        shift = cuts[:, START].astype(np.int64) - np.cumsum(lengths) + lengths
        return self.flat[np.repeat(shift, lengths) + np.arange(lengths.sum())]


def text_alternatives(segmenter: Segmenter, words: list[str], cuts: np.ndarray, ids: np.ndarray, count: int) -> list[dict]:
    """The ``count`` - 1 next best segmentations of a text after the best,
    which has ``ids``.

    Each lists its score and its ``changes``: ``length`` identifiers of the
    best segmentation, from ``place`` on, give way to others.
    """
    nearest = np.sort(np.argsort(cuts[:, GAP], kind="stable")[: count - 1])
    ends = np.cumsum(cuts[:, LENGTH]).astype(np.int64)
    lengths = cuts[:, LENGTH].astype(np.int64)
    ways: list[tuple[float, tuple]] = [(0.0, ())]
    for i in nearest.tolist():
        best = tuple(ids[ends[i] - lengths[i] : ends[i]].tolist())
        cut = segmenter.n_best if len(words[i]) <= LONG_WORD else segmenter.search
        own = [(score - cuts[i, SCORE], other) for score, other in cut(words[i], count + 1) if other != best]
        own = [(0.0, None), *own[: count - 1]]
        ways = heapq.nlargest(count, ((a + b, path if other is None else (*path, (i, other))) for a, path in ways for b, other in own), key=lambda way: way[0])
    total = cuts[:, SCORE].sum()
    return [
        {"score": float(total + less), "changes": [{"place": int(ends[i] - lengths[i]), "length": int(lengths[i]), "ids": list(other)} for i, other in path]}
        for less, path in ways if path
    ][: count - 1]


def encode(text: Column | str, vocabulary: Vocabulary, n_best: int = N_BEST) -> Column:
    """Struct of a text's best ``ids``, their ``score``, up to ``n_best`` - 1
    ``alternatives`` (see ``text_alternatives``) and ``restored``, whether
    decoding gives the text back. Null and empty texts have no pieces."""

    @F.arrow_udf(ENCODED)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = Segmenter(vocabulary)
        memo = CutMemo(segmenter)
        for texts in batches:
            for part in slices((text.as_py() for text in texts), ENCODED_CHARS):
                split = list(map(split_words, part))
                memo.learn(split)
                ids, scores, others, restored = [np.empty(0, np.int32)], [], [], []
                for words in split:
                    cuts = memo.of(words)
                    ids.append(memo.ids(cuts))
                    scores.append(cuts[:, SCORE].sum())
                    others.append(text_alternatives(segmenter, words, cuts, ids[-1], n_best) if words and n_best > 1 else [])
                    restored.append(bool(cuts[:, RESTORED].all()))
                ends = np.cumsum(list(map(len, ids)), dtype=np.int32)
                yield pa.StructArray.from_arrays(
                    [pa.ListArray.from_arrays(ends, np.concatenate(ids)), pa.array(scores, pa.float64()), pa.array(others, ALTERNATIVES), pa.array(restored)],
                    ["ids", "score", "alternatives", "restored"])

    return cut.asNondeterministic()(text)  # so that reading several fields doesn't repeat the work


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Text of an array of piece identifiers, the inverse of ``encode``. Null
    gives null, and bytes that are no UTF-8 the replacement character."""

    @F.arrow_udf("string")
    def join(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        segmenter = Segmenter(vocabulary)
        for arrays in batches:
            yield pa.array([None if row.as_py() is None else segmenter.decode(row.as_py()) for row in arrays], pa.string())

    return join(ids)


def encode_documents(docs: DataFrame, model: str | None = None) -> DataFrame:
    """Pieces of every document (``doc_id``, ``text``); other columns are
    ignored and repeated rows stay."""
    return docs.select("doc_id", encode("text", load_vocabulary(model)).alias("e")).select("doc_id", F.size("e.ids").alias("n_pieces"), "e.*")


def document_pieces(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Piece identifiers of every document."""
    return encode_documents(read(spark, folder, "documents"), model)

"""Ranks documents for a set of texts, with the roles of search reversed.

The index holds the searched items, not the documents. Documents stream
through it in tasks of any size: the counts of a document's terms meet the
items that hold those terms, and each item keeps a heap of its best documents.
The heaps of all tasks are merged at the end. Large sets of items are taken
in blocks, so that the index a task holds has a fixed bound.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import read, stored

TOP = 20
# Terms of all items of a block together, repeats included.
BLOCK_TERMS = 1_000_000
# Scores held at once while documents pass through the index.
CELLS = 1 << 21
# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
# In UTF-8 these are exactly the bytes that this table doesn't turn to spaces.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
RANKED = "item int, doc_id long, score long"


def terms(text: str | None) -> list[bytes]:
    """Terms of a text in order, A-Z lower-cased; null has none."""
    return (text or "").encode().translate(TERM_BYTES).split()


@dataclass(frozen=True)
class ItemIndex:
    """For every term, the items that hold it and how often: those of term
    ``t`` lie from ``starts[t]`` to ``starts[t + 1]``."""

    numbers: dict[bytes, int]
    starts: np.ndarray
    items: np.ndarray
    times: np.ndarray
    size: int


def index_items(texts: list[str | None]) -> ItemIndex:
    """Invert a list of texts."""
    numbers: dict[bytes, int] = {}
    places = [(numbers.setdefault(term, len(numbers)), item) for item, text in enumerate(texts) for term in terms(text)]
    pairs, times = np.unique(np.array(places, np.int64).reshape(-1, 2), axis=0, return_counts=True)
    return ItemIndex(numbers, np.searchsorted(pairs[:, 0], np.arange(len(numbers) + 1)), pairs[:, 1], times, len(texts))


def item_blocks(items: DataFrame, block_terms: int) -> Iterator[list[Row]]:
    """Rows of ``items`` in lists of about ``block_terms`` terms, or one row."""
    block, size = [], 0
    for row in items.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        block.append(row)
        size += 1 + len(terms(row["text"]))
        if size >= block_terms:
            yield block
            block, size = [], 0
    if block:
        yield block


def term_counts(docs: DataFrame, index: ItemIndex) -> DataFrame:
    """Length of every document in terms, and how often it holds each term of
    the index. Documents without terms are left out."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, found, times = [], [], []
            for text in batch["text"]:
                own = terms(text.as_py())
                numbers = np.fromiter(map(index.numbers.get, own, repeat(-1)), np.int64, len(own))
                known, often = np.unique(numbers[numbers >= 0], return_counts=True)
                lengths.append(len(own))
                found.append(known.astype(np.int32))
                times.append(often)
            out = pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lengths, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))],
                ["doc_id", "length", "terms", "times"])
            yield out.filter(pc.greater(out["length"], 0))

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(count, "doc_id long, length long, terms array<int>, times array<long>")


class BestDocuments:
    """The ``top`` best documents of each item seen so far, equal scores by
    the smaller identifier."""

    def __init__(self, items: int, top: int):
        self.top, self.heaps = top, [[] for _ in range(items)]
        # what a document must reach to enter an item's heap
        self.entry = np.ones(items, np.int64)

    def update(self, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer documents to all items; ``scores`` has a row per document."""
        for row, item in zip(*np.nonzero(scores >= self.entry)):
            heap, offer = self.heaps[item], (int(scores[row, item]), -int(ids[row]))
            if len(heap) < self.top:
                heapq.heappush(heap, offer)
            elif offer > heap[0]:
                heapq.heapreplace(heap, offer)
            if len(heap) == self.top:
                self.entry[item] = heap[0][0]

    def rows(self) -> tuple[list[int], list[int], list[int]]:
        flat = [(item, -negative, score) for item, heap in enumerate(self.heaps) for score, negative in heap]
        return tuple(map(list, zip(*flat))) if flat else ([], [], [])


def best_of_tasks(counts: DataFrame, index: ItemIndex, weights: np.ndarray, documents: int, all_terms: int, top: int) -> DataFrame:
    """Stream counted documents through the index; each task returns the
    heaps it ends with."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = BestDocuments(index.size, top)
        rows = max(1, CELLS // index.size)
        for batch in batches:
            for first in range(0, len(batch), rows):
                part = batch.slice(first, rows)
                ids, length = (part[name].to_numpy(zero_copy_only=False) for name in ("doc_id", "length"))
                held = np.diff(part["terms"].offsets.to_numpy())
                term, often = (part[name].flatten().to_numpy() for name in ("terms", "times"))
                doc = np.repeat(np.arange(len(part)), held)
                norm = 75 + 25 * length * documents // all_terms
                worth = weights[term] * (1_000_000_000 * often // (1000 * often + 12 * norm[doc]))
                scores = np.zeros((len(part), index.size), np.int64)
                # a term at a time: each document has it at most once, so no cell is met twice
                order = np.argsort(term, kind="stable")
                for own in np.split(order, np.flatnonzero(np.diff(term[order])) + 1):
                    if len(own):
                        items = slice(index.starts[term[own[0]]], index.starts[term[own[0]] + 1])
                        scores[doc[own][:, None], index.items[items]] += worth[own][:, None] * index.times[items]
                best.update(ids, scores)
        item, doc_id, score = best.rows()
        yield pa.RecordBatch.from_arrays([pa.array(item, pa.int32()), pa.array(doc_id, pa.int64()), pa.array(score, pa.int64())], ["item", "doc_id", "score"])

    return counts.where("doc_id is not null and size(terms) > 0").mapInArrow(search, RANKED)


def search_block(docs: DataFrame, block: list[Row], top: int) -> DataFrame:
    """Best documents of a block of items."""
    index = index_items([row["text"] for row in block])
    counts = stored(term_counts(docs, index), "term-counts")
    totals = counts.agg(F.count("*").alias("documents"), F.sum("length").alias("terms")).first()
    held = np.zeros(len(index.numbers), np.int64)
    for row in counts.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        held[row["term"]] = row["count"]
    count = totals["documents"]
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)
    found = best_of_tasks(counts, index, weights, count, totals["terms"] or 1, top)
    ranked = found.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= top)
    names = docs.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(block)], "item int, item_id long")
    return ranked.join(names, "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` best documents (``doc_id``, ``text``) for every row of
    ``items`` (``item_id``, ``text``), by scores above 0.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``; equal scores
    go by ``doc_id``. Rare terms weigh more, and repetitions in long documents
    less. An item without terms, or whose terms no document holds, has no
    rows; items that share an identifier are ranked each for itself. Documents
    without an identifier count for the weights but are not returned, and
    repeated rows are documents of their own. Other columns are ignored.
    """
    none = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, [search_block(docs, block, top) for block in item_blocks(items, block_terms)] or [none])


def item_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Best documents for every benchmark item."""
    return rank_documents(read(spark, folder, "documents"), read(spark, folder, "benchmark"))

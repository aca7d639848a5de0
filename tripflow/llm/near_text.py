"""Finds documents whose word shingles overlap, by a grouped prefix join.

Shingles get one global order, rare ones first. Two sets can only be alike
if the early parts (prefixes) of both hold a common shingle, and its place in
each bounds the size of the other set. Documents with equal sets are one set,
and sets with identical prefixes and size form one group, so only groups are
paired; the sets of paired groups are then compared in full.

Components need no link between sets that are already connected. So a first
round compares everything in a posting list with one leader, and a second
round compares the remaining pairs, those between different components.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import compress, decompress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tripflow.llm.bloom import BITS_PER_KEY, build_bloom
from tripflow.llm.components import components
from tripflow.llm.shingles import alike, may_be_alike, outline, shingles
from tripflow.llm.storage import read, stored
from tripflow.llm.words import slices

# Cells of the frequency sketch: its size is fixed, whatever the input.
CELLS = 1 << 22
CHUNK = 1 << 16
# Most bits of the filter that picks texts to compare: one MiB.
FILTER_BITS = 1 << 23


def frequency_levels(texts: DataFrame) -> np.ndarray:
    """How far above the mean the document counts of the shingles in each
    sketch cell lie, in powers of two; 0 for ordinary ones.

    The levels only order shingles: an inexact one costs time, never a link.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cells = np.zeros(CELLS, np.uint32)
        for batch in batches:
            for part in slices(batch.iloc[:, 0]):
                found = np.concatenate([shingles(text) for text in part])
                cells += np.bincount((found % np.uint64(CELLS)).astype(np.int64), minlength=CELLS).astype(np.uint32)
        yield pd.DataFrame({"chunk": range(CELLS // CHUNK), "cells": [compress(x.tobytes(), 1) for x in cells.reshape(-1, CHUNK)]})

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, cells in zip(batch["chunk"], batch["cells"]):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(decompress(cells), np.uint32).astype(np.int64)
        yield pd.DataFrame({"chunk": sums.keys(), "cells": [compress(x.tobytes(), 1) for x in sums.values()]})

    schema = "chunk int, cells binary"
    rows = texts.mapInPandas(count, schema).repartition("chunk").mapInPandas(add, schema).collect()
    cells = np.zeros((CELLS // CHUNK, CHUNK))
    for row in rows:
        cells[row["chunk"]] = np.frombuffer(decompress(row["cells"]), np.int64)
    usual = cells.mean() + 6 * np.sqrt(cells.mean()) + 8
    return np.ceil(np.log2(np.maximum(cells.ravel() / usual, 1))).astype(np.uint8)


def set_prefixes(docs: DataFrame, levels: np.ndarray) -> DataFrame:
    """Per document the size and digest of its shingle set, and the set's
    prefix with a digest of it, and the set's outline. Sets without shingles all differ."""

    @F.pandas_udf("size long, digest binary, prefix_digest long, prefix array<long>, outline binary")
    def describe(texts: pd.Series) -> pd.DataFrame:
        found = []
        for text in texts:
            items = shingles(text)
            prefix = items[np.argsort(levels[(items % np.uint64(CELLS)).astype(np.int64)], kind="stable")]
            prefix = prefix[: len(items) // 4 + 1].view(np.int64)
            found.append((len(items), xxh3_128_digest(items.tobytes()), xxh3_64_intdigest(prefix.tobytes()) >> 1, prefix, outline(items)))
        return pd.DataFrame(found, columns=["size", "digest", "prefix_digest", "prefix", "outline"])

    own = F.col("doc_id").cast("string").cast("binary")
    described = docs.select("doc_id", describe.asNondeterministic()("text").alias("x")).select("doc_id", "x.*")
    return described.withColumn("digest", F.when(F.col("size") > 0, F.col("digest")).otherwise(own))


@F.pandas_udf(BooleanType())
def _texts_alike(left: pd.Series, right: pd.Series) -> pd.Series:
    known = lru_cache(8)(shingles)
    return pd.Series([alike(known(a), known(b)) for a, b in zip(left, right)], dtype=bool)


@F.pandas_udf(BooleanType())
def _outlines_alike(size_a: pd.Series, outline_a: pd.Series, size_b: pd.Series, outline_b: pd.Series) -> pd.Series:
    return pd.Series(list(map(may_be_alike, size_a, outline_a, size_b, outline_b)), dtype=bool)


def _verified(pairs: DataFrame, described: DataFrame, docs: DataFrame) -> DataFrame:
    """Keep the pairs (a, b) of documents whose whole sets are alike.

    Outlines rule out most pairs, so few texts have to move. A filter of
    bounded size drops the other texts before the joins.
    """
    brief = described.select("doc_id", "size", "outline")
    left, right = brief.toDF("a", "size_a", "outline_a"), brief.toDF("b", "size_b", "outline_b")
    near = pairs.distinct().join(left, "a").join(right, "b").where(_outlines_alike("size_a", "outline_a", "size_b", "outline_b"))
    near = stored(near.select("a", "b"), "pairs")
    ids = near.select(F.explode(F.array("a", "b")).alias("doc_id"))
    wanted = build_bloom(ids, min(FILTER_BITS, max(64, 2 * BITS_PER_KEY * near.count())))
    texts = docs.where(wanted.has(F.col("doc_id")))
    left, right = texts.toDF("a", "text_a"), texts.toDF("b", "text_b")
    return stored(near.join(left, "a").join(right, "b").where(_texts_alike("text_a", "text_b")).select("a", "b"), "links")


def near_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Connect documents whose five-word shingle sets have a Jaccard
    similarity of 0.75 or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    identifier reachable over links. Null and wordless texts have no shingles
    and link with nothing. Repeated rows are copies of each other. A row
    without identifier keeps a null one and never names a component. Other
    columns are ignored. An empty table gives an empty result.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    described = stored(set_prefixes(docs, frequency_levels(docs.select("text"))), "prefixes")
    sets = described.groupBy("size", "digest").agg(F.min("doc_id").alias("set_id"), F.first("prefix_digest").alias("prefix_digest"))
    groups = sets.groupBy("size", "prefix_digest").agg(F.min("set_id").alias("group_id"))
    sets = stored(sets.join(groups, ["size", "prefix_digest"]).select("size", "digest", "set_id", "group_id"), "sets")
    members = sets.where("size > 0").select("set_id", "group_id")

    shared = stored(_shared_postings(described, members), "postings")
    leading = shared.where("leader.group_id != group_id and size <= leader.most and leader.size <= most")
    first = leading.select(F.col("leader.group_id").alias("a"), "group_id").distinct().join(members, "group_id").select("a", F.col("set_id").alias("b"))
    inside = members.where("set_id != group_id").select(F.col("group_id").alias("a"), F.col("set_id").alias("b"))
    links = _verified(first.unionByName(inside), described, docs)

    known = components(links)
    placed = stored(members.join(known, members["set_id"] == known["id"], "left").select("set_id", "group_id", F.coalesce("component", "set_id").alias("component")), "placed")
    links = links.unionByName(_verified(_open_pairs(shared, placed), described, docs))
    known = components(links)
    return (described.select("doc_id", "size", "digest").join(sets.select("size", "digest", "set_id"), ["size", "digest"], "left")
            .join(known, F.col("set_id") == F.col("id"), "left")
            .select("doc_id", F.col("size").alias("n_shingles"), F.coalesce("component", "set_id").alias("component_id")))


def _shared_postings(described: DataFrame, members: DataFrame) -> DataFrame:
    """Places of prefix shingles that several groups hold.

    ``most`` is the largest set that can be alike if the shingle is the first
    one in common: a set of n shingles has n - i from place i on, and links
    need 3/7 of both sizes in common. ``leader`` is the roomiest place.
    """
    leaders = members.select(F.col("group_id").alias("doc_id")).distinct()
    places = described.select("doc_id", "size", "prefix").join(leaders, "doc_id", "left_semi").select(
        F.col("doc_id").alias("group_id"), "size", F.posexplode("prefix").alias("place", "shingle"))
    places = places.select("shingle", "group_id", "size", F.expr("(4 * size - 7 * place) div 3").alias("most"))
    order = Window.partitionBy("shingle").orderBy(F.desc(F.col("most") / F.col("size")), "group_id")
    return places.select(
        "*", F.first(F.struct("group_id", "size", "most")).over(order).alias("leader"), F.lead("group_id").over(order).alias("next"),
    ).where("next is not null or leader.group_id != group_id").drop("next")


def _open_pairs(shared: DataFrame, placed: DataFrame) -> DataFrame:
    """Pairs of sets in different components that may still be alike."""
    spans = placed.groupBy("group_id").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    postings = shared.drop("leader").join(spans, "group_id")
    a, b = postings.alias("a"), postings.alias("b")
    groups = a.join(b, F.expr(
        "a.shingle = b.shingle and a.group_id < b.group_id and a.size <= b.most and b.size <= a.most "
        "and (a.low != b.high or a.high != b.low)")).select(F.col("a.group_id").alias("group_a"), F.col("b.group_id").alias("group_b")).distinct()
    groups = groups.unionByName(spans.where("low != high").select(F.col("group_id").alias("group_a"), F.col("group_id").alias("group_b")))
    left, right = placed.toDF("a", "group_a", "component_a"), placed.toDF("b", "group_b", "component_b")
    return groups.join(left, "group_a").join(right, "group_b").where(
        "component_a != component_b and (group_a != group_b or a < b)").select("a", "b")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Shingle count and near-copy component of every document."""
    return near_copies(read(spark, folder, "documents"))

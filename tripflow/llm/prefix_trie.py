"""Finds what conversations share: the tree of their common beginnings.

Every turn gets a key that stands for all turns up to it, so two
conversations share as many turns as their lists of keys. The lists are sorted
over the whole cluster and cut into blocks of bounded size. In a block, a
sparse table answers range-minimum questions over the lengths shared by
neighbours: from each of these shared beginnings, one binary search to the
left and one to the right give its members, independently of all others. Each
block counts what begins in it, so the counts of a node that spans blocks add
up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.llm.storage import stored

# Turns that a block may hold, unless a single conversation has more.
BLOCK_TURNS = 1 << 18
ROOT = b""
NODES = (
    "block string, node binary, parent binary, open boolean, depth long, members long, least long, parent_least long, "
    "children long, leaves long, saved long"
)


def conversation_paths(turns: DataFrame, others: DataFrame | None) -> DataFrame:
    """A row per conversation with its keys in order (``path``) and the code
    points of all texts up to each turn (``chars``).

    Only digests of texts are moved. One row holds 24 bytes for every turn of
    its conversation.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text)))
    said = turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), F.struct("turn", digest.alias("digest"), F.length(text).cast("long").alias("chars")).alias("said"))
    if others is not None:
        said = said.unionByName(others.where("conv_id is not null").select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    lists = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, chars = [], []
            for digests, sizes in zip(batch["digests"].to_pylist(), batch["sizes"].to_pylist()):
                paths.append(list(accumulate(digests, lambda so_far, own: hashlib.md5(so_far + own).digest(), initial=ROOT))[1:])
                chars.append(list(accumulate(sizes)))
            yield pa.RecordBatch.from_arrays(
                [batch["conv_id"], pa.array(paths, pa.list_(pa.binary())), pa.array(chars, pa.list_(pa.int64()))], ["conv_id", "path", "chars"])

    return lists.select("conv_id", F.col("said.digest").alias("digests"), F.col("said.chars").alias("sizes")).mapInArrow(
        chain, "conv_id long, path array<binary>, chars array<long>")


class RangeMinimum:
    """Sparse table: the minimum of any range of an array in two look-ups."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while 2 << len(self.levels) - 1 <= len(values):
            half, last = 1 << len(self.levels) - 1, self.levels[-1]
            self.levels.append(np.minimum(last[:-half], last[half:]))

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Minima from ``first`` to ``last``, both included."""
        level = np.frexp(last - first + 1)[1] - 1
        out = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            out[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] + 1 - (1 << int(k))])
        return out


def extents(shared: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last sequence that share as much as sequence ``at`` does
    with the one before; ``shared[i]`` is what ``i - 1`` and ``i`` share."""
    table, depth = RangeMinimum(shared), shared[at]
    first, last = at - 1, at.copy()
    for step in (1 << k for k in reversed(range(len(shared).bit_length()))):
        fits = first - step >= 0
        fits[fits] = table.of(first[fits] - step + 1, at[fits]) >= depth[fits]
        first = np.where(fits, first - step, first)
        fits = last + step < len(shared)
        fits[fits] = table.of(at[fits], last[fits] + step) >= depth[fits]
        last = np.where(fits, last + step, last)
    return first, last


def shared_lengths(paths: list[list[bytes]], size: np.ndarray) -> np.ndarray:
    """How many turns each sequence but the first shares with the one before."""
    start = np.cumsum(size) - size
    keys = np.frombuffer(b"".join([key for path in paths for key in path]), np.uint64).reshape(-1, 2)
    common = np.minimum(size[:-1], size[1:])
    pair = np.repeat(np.arange(len(common)), common)
    place = np.arange(len(pair)) - np.repeat(np.cumsum(common) - common, common)
    same = (keys[start[pair] + place] == keys[start[pair + 1] + place]).all(axis=1)
    return np.bincount(pair[same], minlength=len(common)).astype(np.int64)


def block_nodes(block: str, rows: list[tuple], before: int, after: int) -> pa.RecordBatch:
    """Nodes of the tree over a block of sorted, distinct sequences.

    ``rows`` holds (path, chars, members, least conversation) of each;
    ``before`` and ``after`` are how many turns the first and the last one share with
    their neighbours outside, -1 if they have none.
    """
    count = len(rows)
    paths, chars = [row[0] for row in rows], [row[1] for row in rows]
    times, least = (np.array([row[k] for row in rows], np.int64) for k in (2, 3))
    size = np.fromiter(map(len, paths), np.int64, count)
    # code points before each turn and after the last one, a place more per sequence
    upto = np.fromiter((n for own in chars for n in (0, *own)), np.int64, int(size.sum()) + count)
    own = np.cumsum(size) - size + np.arange(count)

    shared = np.r_[-1, shared_lengths(paths, size), -1]

    # members of every beginning that neighbours share, and of every sequence alone
    at = np.arange(1, count)
    first, last = extents(shared[:count], at)
    spans, forks = np.unique(np.column_stack([first, last, shared[1:count]]), axis=0, return_counts=True)
    alone = np.column_stack([np.arange(count), np.arange(count), size])
    spans, forks = np.concatenate([spans.reshape(-1, 3), alone]), np.r_[forks, np.zeros(count, np.int64)]
    # all lengths down to what the span shares with its surroundings have these members
    top = np.maximum(shared[spans[:, 0]], shared[spans[:, 1] + 1]) + 1
    lengths = np.maximum(spans[:, 2] - top + 1, 0)
    span = np.repeat(np.arange(len(spans)), lengths)
    depth = top[span] + np.arange(len(span)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    first, last = spans[span, 0], spans[span, 1]

    known = shared[:count].copy()
    known[0] = before
    following = np.r_[shared[1:count], after]
    so_far = lambda values: np.r_[0, np.cumsum(values)]
    members, leaves = so_far(times), so_far(size > following)
    said = so_far(times * upto[own + size])
    new = so_far(upto[own + size] - upto[own + np.maximum(known, 0)])
    above = np.maximum(depth - 1, 0)
    total = members[last + 1] - members[first]
    begun = np.maximum(above, known[first])
    saved = said[last + 1] - said[first] - total * upto[own[first] + above] - (new[last + 1] - new[first + 1]) - (upto[(own + size)[first]] - upto[own[first] + begun])
    children = np.where(depth == spans[span, 2], forks[span], 0) + ((known[first] <= depth) & (size[first] > depth))
    low = RangeMinimum(least).of(first, last)

    name = lambda i, d: paths[i][d - 1] if d > 0 else ROOT
    nodes = [name(i, d) for i, d in zip(first.tolist(), depth.tolist())]
    parents = [name(i, d - 1) if d else None for i, d in zip(first.tolist(), depth.tolist())]
    least_of = dict(zip(nodes, low.tolist()))
    return pa.RecordBatch.from_pydict({
        "block": [block] * len(nodes), "node": nodes, "parent": parents,
        "open": (first == 0) & (depth <= before) | (last == count - 1) & (depth <= after),
        "depth": depth, "members": total, "least": low, "parent_least": [least_of.get(parent) for parent in parents],
        "children": children, "leaves": leaves[last + 1] - leaves[first], "saved": saved,
    })


def outer_lengths(sequences: DataFrame) -> dict[int, tuple[int, int]]:
    """For each part of the sorted sequences, how many turns its first and
    last one share with the parts around it: two numbers per part."""
    ends = sequences.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    in_order = Window.orderBy("part")
    same = lambda a, b: F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda equal: equal))
    edges = ends.select(
        "part", same(F.lag("last").over(in_order), F.col("first")).alias("before"),
        same(F.col("last"), F.lead("first").over(in_order)).alias("after"))
    return {r["part"]: tuple(-1 if n is None else n for n in (r["before"], r["after"])) for r in edges.collect()}


def tree_blocks(sequences: DataFrame, block_turns: int) -> DataFrame:
    """Nodes of every block of the sorted sequences."""
    edges = outer_lengths(sequences)

    def shared(a: list[bytes], b: list[bytes]) -> int:
        return sum(x == y for x, y in zip(a, b))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, number, rows, turns, before = None, 0, [], 0, -1
        for batch in batches:
            for row in zip(*(batch[name].to_pylist() for name in ("part", "path", "chars", "members", "least"))):
                if row[0] != part:
                    if rows:
                        yield block_nodes(f"{part}-{number}", rows, before, edges[part][1])
                    part, number, rows, turns, before = row[0], 0, [], 0, edges[row[0]][0]
                elif turns + len(row[1]) > block_turns:
                    after = shared(rows[-1][0], row[1])
                    yield block_nodes(f"{part}-{number}", rows, before, after)
                    number, rows, turns, before = number + 1, [], 0, after
                rows.append(row[1:])
                turns += len(row[1])
        if rows:
            yield block_nodes(f"{part}-{number}", rows, before, edges[part][1])

    return sequences.repartition("part").sortWithinPartitions("part", "path").mapInArrow(cut, NODES)


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the identifiers of the conversations that end at each node,
    ascending and joined by commas. They pass one by one, so a task holds one
    batch however many end at one node."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, now = None, None
        for batch in batches:
            nodes, digests = [], []
            for own, conv_id in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                if own != node:
                    if now:
                        nodes.append(node)
                        digests.append(now.hexdigest())
                    node, now = own, hashlib.sha256(str(conv_id).encode())
                else:
                    now.update(f",{conv_id}".encode())
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())], ["node", "ends_sha256"])
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([now.hexdigest()])], ["node", "ends_sha256"])

    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, others: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """A row for every distinct beginning of the conversations in ``turns``
    (``conv_id``, ``turn``, ``role``, ``text``).

    ``others`` may name further conversations (``conv_id``), which have no turns
    unless ``turns`` has some. Turns are ordered by ``turn``, null first, equal
    ones by their content. Null roles and texts are empty, repeated rows are
    turns of their own, rows without ``conv_id`` and other columns are ignored.
    Without any conversation there are no rows, not even for the root.

    A node's members are the conversations that start with it. Returns
    ``conv_id`` (the least member), ``depth`` in turns, ``parent_conv_id`` (null
    for the root), ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_tokens``
    (code points that members repeat, both over the node and all below it),
    ``ends_sha256`` (see ``end_digests``), and the keys ``node`` and ``parent``.
    """
    paths = stored(conversation_paths(turns, others), "paths")
    distinct = paths.groupBy("path", "chars").agg(F.count("*").alias("members"), F.min("conv_id").alias("least"))
    ordered = distinct.repartitionByRange("path").sortWithinPartitions("path").withColumn("part", F.spark_partition_id())
    nodes = stored(tree_blocks(stored(ordered, "sequences"), block_turns), "tree-blocks")
    # parents that span blocks have their least member elsewhere for some of their children
    spanning = nodes.where("open").select("block", F.col("node").alias("parent"), "least")
    whole = spanning.groupBy("parent").agg(F.min("least").alias("whole_least"))
    known = nodes.join(spanning.select("block", "parent").join(whole, "parent"), ["block", "parent"], "left")
    tree = known.groupBy("node").agg(
        F.min("least").alias("conv_id"), F.first("depth").alias("depth"), F.min(F.coalesce("whole_least", "parent_least")).alias("parent_conv_id"),
        F.sum("members").alias("n_convs"), F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        F.first("parent").alias("parent"))
    ends = end_digests(paths.select(F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(ROOT)).alias("node"), "conv_id"))
    return tree.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"), "node", "parent")

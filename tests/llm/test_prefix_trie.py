"""The tree of common beginnings against one built turn by turn, with small
conversations made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from hashlib import sha256

import pytest

from tripflow.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int"


def _tree(conversations):
    members, below = defaultdict(list), defaultdict(list)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv_id)
    leaves, saved, rows = {}, {}, []
    for node in sorted(members, key=len, reverse=True):
        own = members[node]
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        saved[node] = sum(saved[n] for n in below[node]) + (len(own) - 1) * len(node[-1][1] if node else "")
        ends = ",".join(str(c) for c in sorted(own) if conversations[c] == node)
        parent = min(members[node[:-1]]) if node else None
        rows.append((min(own), len(node), parent, len(own), len(below[node]), leaves[node], saved[node], sha256(ends.encode()).hexdigest()))
        if node:
            below[node[:-1]].append(node)
    return sorted(rows, key=str)


def _found(turns, others=None, **options):
    return sorted((tuple(r)[:8] for r in prefix_trie(turns, others, **options).collect()), key=str)


@pytest.fixture(params=["true", "false"])
def parts(spark, request):
    """Sorted sequences in one part, and in several."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(name, request.param)
    yield
    spark.conf.unset(name)


def test_tree_equals_one_built_turn_by_turn(spark, parts):
    rnd = random.Random(7)
    said = [("user", "a"), ("user", "bb"), ("assistant", "a"), ("", "日本"), ("", "")]
    conversations = {i: tuple(rnd.choices(said, [9, 3, 3, 1, 1], k=rnd.randint(0, 7))) for i in range(200)}
    rows = [(c, n, role or None, text or None, 1) for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 0, "user", "a", 1)], TURNS)
    others = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id long")
    want = _tree(conversations)
    assert _found(turns, others) == want
    assert _found(turns, others, block_turns=5) == want


def test_few_and_odd_conversations(spark):
    none = spark.createDataFrame([], TURNS)
    assert _found(none) == []
    assert _found(none, spark.createDataFrame([(3,)], "conv_id long")) == _tree({3: ()})
    # a null turn comes first, repeated turns stay, and long conversations are whole
    rows = [(1, 0, "user", "b", 1), (1, None, "user", "a", 1), (1, 0, "user", "b", 1)]
    assert _found(spark.createDataFrame(rows, TURNS)) == _tree({1: (("user", "a"), ("user", "b"), ("user", "b"))})
    long = tuple(("user", "x" * (i % 3)) for i in range(3000))
    rows = [(c, n, *turn, 1) for c, turns in {1: long, 2: long[:2000], 3: long}.items() for n, turn in enumerate(turns)]
    assert _found(spark.createDataFrame(rows, TURNS), block_turns=100) == _tree({1: long, 2: long[:2000], 3: long})

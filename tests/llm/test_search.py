"""Reversed search against a plain ranking, with small rows made up for the
tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

from tripflow.llm.search import rank_documents


def _ranking(docs, items, top):
    capitals = {i: i + 32 for i in range(65, 91)}
    terms = lambda text: [t.translate(capitals) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
    held = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    held = [(doc_id, counts) for doc_id, counts in held if counts]
    count, length = len(held), sum(c.total() for _, c in held)
    having = Counter(term for _, counts in held for term in counts)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, counts in held:
            norm = 75 + 25 * counts.total() * count // length
            score = sum(
                math.floor(1000 * math.log((2 * count + 2) / (2 * having[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 12 * norm))
                for t in terms(text) if counts[t])
            if score and doc_id is not None:
                scores.append((-score, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found)


def test_ranking_equals_a_plain_one(spark):
    rnd = random.Random(11)
    words = ["the", "THE", "é", "É", "x1", "don't", "a\x7fb", "日本", "Straße", "İ", "-"] + [f"w{i}" for i in range(30)]
    docs = [(i, " ".join(rnd.choices(words, k=rnd.randint(0, 60)))) for i in range(300)]
    docs += [(1000 + i, "tie w1") for i in range(9)] + [(None, "w1 w2"), (2000, None), (2001, ""), (2002, "..."), (7, docs[7][1])]
    items = [(i, " ".join(rnd.choices(words, k=12))) for i in range(6)] + [(20, "tie"), (21, None), (22, "nowhere"), (23, "w1 w1 w1 W2")]
    table = spark.createDataFrame([(*row, 1) for row in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame(items, "item_id long, text string")
    want = _ranking(docs, items, 7)
    for block_terms in (20, 1000):
        assert sorted(map(tuple, rank_documents(table, asked, 7, block_terms).collect())) == want
    assert rank_documents(table.limit(0), asked).count() == rank_documents(table, asked.limit(0)).count() == 0

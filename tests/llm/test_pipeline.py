"""Stages of the corpus pipeline, with small rows made up for the tests."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import one_per_group, weighted_sources

SCHEMA = "doc_id long, text string, source string"


def _text(name: int) -> str:
    return " ".join(f"w{name}x{i}" for i in range(12))


def test_near_copies_keep_one_row_of_every_text(spark):
    rows = [(None, _text(0), "a"), (None, _text(1), "a"), (5, _text(2), "a"), (5, _text(3), "a"), (4, _text(3), "b"), (5, _text(2), "a"), (None, _text(2), "b")]
    got = one_per_group(spark, spark.createDataFrame(rows, SCHEMA), "").collect()
    assert Counter(map(tuple, got)) == Counter([rows[0], rows[1], rows[2], rows[4]])


def test_source_mix_takes_every_row_for_itself(spark):
    rows = [(None, _text(i), "a") for i in range(20)] + [(i // 2, _text(100 + i // 2), "a") for i in range(20)]
    got = Counter(map(tuple, weighted_sources(spark, spark.createDataFrame(rows, SCHEMA), "").collect()))
    # the target is one and a half times the words given
    assert got.total() == 60
    assert all(n <= got[row] <= 2 * n for row, n in Counter(rows).items())

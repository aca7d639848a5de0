"""Tables that survive failed writes, repeated loads and new streams, with
small rows made up for the tests."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests.helpers import new_root
from tripflow.plans import feed, loads
from tripflow.sinks.keyed import KeyedParquetSink
from tripflow.sinks.writers import ensure_table, register_partitions


def test_a_new_stream_wins_over_an_old_sink(spark):
    path, rows = f"{new_root()}/sink", lambda *r: spark.createDataFrame(r, "zone int, n bigint")
    old = KeyedParquetSink(path, ["zone"])
    for batch_id in range(5):
        old.upsert(rows((1, batch_id), (2, batch_id)), batch_id)
    KeyedParquetSink(path, ["zone"]).upsert(rows((1, 50)), 5)  # the same stream after a restart
    new = KeyedParquetSink(path, ["zone"])
    new.upsert(rows((1, 100), (None, 7)), 0)
    new.upsert(rows((1, 101)), 1)
    assert {r["zone"]: r["n"] for r in new.read(spark).collect()} == {1: 101, 2: 4, None: 7}


def test_a_sink_reads_only_latest_rows_and_changes_since(spark):
    sink = KeyedParquetSink(f"{new_root()}/sink", ["zone"], compact_every=4)
    for batch_id in range(10):
        sink.upsert(spark.createDataFrame([(0, batch_id), (batch_id, 1)], "zone int, n bigint"), batch_id)
    assert sink.table.read(spark).count() == 8 + 4  # copied after the eighth, two rows each in the last two
    got = {r["zone"]: r["n"] for r in sink.read(spark).collect()}
    assert got == {0: 9} | {zone: 1 for zone in range(1, 10)}


def test_a_partitioned_table_reads_the_same_by_name_and_path(spark):
    path = f"{new_root()}/t"
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "v int, day string")
    name = ensure_table(spark, "declared_before_writing", rows.schema, path, ["day"])
    rows.write.mode("append").partitionBy("day").parquet(path)
    register_partitions(spark, name)
    assert sorted(map(tuple, spark.table(name).collect())) == sorted(map(tuple, spark.read.parquet(path).collect())) == [(1, "a"), (2, "b")]


def test_loads_replace_the_table_they_are_given(spark, sf0001):
    for load in (loads.load_trips_and_zones, loads.load_payment_lookup):
        first = load(spark, sf0001).count()
        tables = len(spark.catalog.listTables())
        assert load(spark, sf0001).count() == first
        assert len(spark.catalog.listTables()) == tables
    target = f"{new_root()}/records"
    first = feed.feed_records_load(spark, sf0001, target).count()
    assert feed.feed_records_load(spark, sf0001, target).count() == first

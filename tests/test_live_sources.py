"""Sources that are read bit by bit: a topic by offsets, an API by pages."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.helpers import TOPIC_DDL, new_root, table
from tripflow.plans.feed import feed_records
from tripflow.sources.feed import scan_paged_json
from tripflow.sources.paged_api import read_pages
from tripflow.streaming.decode import rides
from tripflow.streaming.jobs import decode_from_timestamp, late_event_drop_windows, stream_from_timestamp

BASE = datetime(2024, 6, 1)


def _message(offset: int, seconds: int, partition: int = 0, arrived: datetime = BASE) -> tuple:
    """A green trip message made up for the tests."""
    time = f"{BASE + timedelta(seconds=seconds):%Y-%m-%d %H:%M:%S}"
    return "green-trips", partition, offset, arrived, json.dumps({"lpep_pickup_datetime": time, "PULocationID": 1}).encode()


def test_a_topic_streams_from_an_instant_and_resumes(spark):
    root, base = new_root(), new_root()
    at = lambda minutes: BASE + timedelta(minutes=minutes)
    # partition 0 has a message with an earlier time behind its start, 1 has offsets that miss numbers, 2 ends before
    # the instant; one message is cut off on purpose
    rows = [_message(i, i, 0, at(i if i != 7 else 0)) for i in range(10)] + [_message(100 + 7 * i, i, 1, at(4 + i)) for i in range(5)]
    rows += [_message(0, 0, 2, at(1)), ("green-trips", 0, 10, at(10), b'{"lpep_pickup'), ("rides", 0, 0, at(9), b"{}")]
    messages = table(spark, root, "topic_records", rows, TOPIC_DDL)
    start = at(5)
    same = lambda: sorted((r["partition"], r["offset"]) for r in decode_from_timestamp(spark, root, start).collect())
    got = lambda: sorted((r["partition"], r["offset"]) for r in stream_from_timestamp(spark, root, base, start, steps=3).collect())
    assert got() == same() == [(0, i) for i in range(5, 10)] + [(1, 100 + 7 * i) for i in range(1, 5)]
    assert got() == same()
    messages.unionByName(spark.createDataFrame([_message(11, 11, 0, at(11)), _message(1, 1, 2, at(12))], TOPIC_DDL)).write.parquet(f"{root}/more")
    spark.read.parquet(f"{root}/more").write.mode("overwrite").parquet(f"{root}/topic_records.parquet")
    assert got() == same() and (2, 1) in got() and (0, 11) in got()
    assert [r["offset"] for r in spark.read.parquet(f"{base}/quarantine").collect()] == [10]


def test_late_events_of_one_file_are_dropped(spark):
    root = new_root()
    # one message a minute, the last one an hour late
    table(spark, root, "topic_records", [_message(i, 60 * i) for i in range(80)] + [_message(80, 60)], TOPIC_DDL)
    counts = [r["num_trips"] for r in late_event_drop_windows(spark, root).collect()]
    assert set(counts) == {1} and len(counts) >= 70


def test_bad_ride_times_are_set_aside(spark):
    # made-up messages with times that are no time
    good = {"0": 0, "1717200000000": 1717200000000, "1717200000000.5": 1717200000000.5}
    bad = ['"NaN"', "1e300", "-1e300", '"Infinity"', "null", '"1717200000000"', "9223372036854775807"]
    values = [f'{{"tpep_pickup_datetime": {text}, "PULocationID": 1}}'.encode() for text in [*good, *bad]]
    messages = spark.createDataFrame([("rides", 0, i, BASE, value) for i, value in enumerate(values)], TOPIC_DDL)
    assert [r["decodable"] for r in rides(messages).orderBy("offset").collect()] == [True] * len(good) + [False] * len(bad)


def test_pages_fetched_live_give_the_records_of_landed_ones(spark, sf0001):
    landed = spark.read.parquet(f"{sf0001}/feed_pages.parquet")
    run_id = landed.agg(F.min("run_id")).first()[0]
    bodies = {r["page"]: r["body"] for r in landed.where(F.col("run_id") == run_id).collect()}
    for task_pages in (1, 3, 500):
        pages = read_pages(spark, bodies.get, run_id, 40, task_pages)
        got = scan_paged_json(pages)
        want = feed_records(spark, sf0001).where(F.col("run_id") == run_id)
        assert got.count() == want.count() > 0 and got.exceptAll(want).count() == 0

"""Streaming behaviour on small topics the tests land file by file:
late-data policies, restarts and idempotent upserts."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tests.helpers import TOPIC_DDL, new_root
from tripflow.sinks.keyed import KeyedParquetSink
from tripflow.sources.topic import read_topic_stream
from tripflow.streaming.decode import decoded_green_trips
from tripflow.streaming.jobs import decode_stream
from tripflow.streaming.late import run_correct_late, run_drop_late

BASE = datetime(2024, 6, 1)


def _message(seconds: int, zone: int = 1) -> bytes:
    """A green trip message made up for the tests, picked up ``seconds``
    after BASE."""
    t = BASE + timedelta(seconds=seconds)
    return json.dumps({
        "lpep_pickup_datetime": t.strftime("%Y-%m-%d %H:%M:%S"),
        "lpep_dropoff_datetime": (t + timedelta(minutes=5)).strftime("%Y-%m-%d %H:%M:%S"),
        "PULocationID": zone, "DOLocationID": 2, "passenger_count": 1,
        "trip_distance": 1.0, "tip_amount": 1.0, "total_amount": 10.0,
    }).encode()


def _land(spark, folder: str, arrivals: list[list], start_offset: int = 0) -> int:
    """Land each micro-batch of arrivals as its own file, in order. Items are
    event seconds or raw bytes; returns the next offset."""
    offset = start_offset
    for i, batch in enumerate(arrivals):
        rows = []
        for item in batch:
            value = item if isinstance(item, bytes) else _message(item)
            rows.append(("green-trips", 0, offset, BASE, value))
            offset += 1
        spark.createDataFrame(rows, TOPIC_DDL).coalesce(1).write.parquet(f"{folder}/batch-{offset:06d}")
    return offset


def _counts(df):
    return {int((r["window_start"] - BASE).total_seconds()): r["num_trips"] for r in df.collect()}


def test_append_mode_emits_closed_windows_once_and_drops_late_events(spark):
    root = new_root()
    _land(spark, f"{root}/topic", [[7], [12], [4], [30], [31], [3]])
    rows = decoded_green_trips(read_topic_stream(spark, f"{root}/topic/*/*.parquet", files_per_trigger=1))
    out = run_drop_late(spark, rows, f"{root}/run", size="10 seconds", delay="5 seconds")
    # 4 arrives before the watermark passes it and counts; 3 arrives after
    # window 0 closed and is dropped; window 30 is still open at the end
    assert _counts(out) == {0: 2, 10: 1}


def test_update_mode_revises_windows_within_the_allowed_lateness(spark):
    root = new_root()
    _land(spark, f"{root}/topic", [[7], [12], [30], [3], [100], [101], [8]])
    rows = decoded_green_trips(read_topic_stream(spark, f"{root}/topic/*/*.parquet", files_per_trigger=1))
    out = run_correct_late(spark, rows, f"{root}/run", size="10 seconds", delay="5 seconds", lateness="20 seconds")
    # 3 arrives within the lateness bound and revises window 0; 8 arrives
    # after the watermark (100 - 25) has passed it and is ignored (Spark
    # applies a watermark to late rows from the batch after it is reached)
    assert _counts(out) == {0: 2, 10: 1, 30: 1, 100: 2}


def test_restart_resumes_without_loss_or_repeats(spark):
    root = new_root()
    # the second file holds a deliberately truncated message, made up for the test
    nxt = _land(spark, f"{root}/topic", [[1, 2], [b'{"lpep_pickup_datetime": "2024-06-01 00:00']])
    source = f"{root}/topic/*/*.parquet"
    first = decode_stream(spark, source, f"{root}/run")
    assert first.count() == 2
    _land(spark, f"{root}/topic", [[3]], start_offset=nxt)
    again = decode_stream(spark, source, f"{root}/run")
    assert sorted(r["offset"] for r in again.collect()) == [0, 1, 3]
    quarantined = spark.read.parquet(f"{root}/run/quarantine").collect()
    assert [r["offset"] for r in quarantined] == [2]


def test_keyed_upsert_replaces_rows_and_replays_change_nothing(spark):
    sink = KeyedParquetSink(f"{new_root()}/sink", ["window_start", "zone"])
    ddl = "window_start timestamp_ntz, zone int, n bigint"
    sink.upsert(spark.createDataFrame([(BASE, 1, 1), (BASE, None, 2)], ddl), 0)
    batch = spark.createDataFrame([(BASE, 1, 5), (BASE + timedelta(days=1), 2, 1)], ddl)
    sink.upsert(batch, 1)
    sink.upsert(batch, 1)
    got = sorted((r["zone"] or 0, r["n"]) for r in sink.read(spark).collect())
    assert got == [(0, 2), (1, 5), (2, 1)]


def test_a_half_written_upsert_is_repaired_by_its_replay(spark):
    sink = KeyedParquetSink(f"{new_root()}/sink", ["zone"])
    ddl = "zone int, n bigint"
    sink.upsert(spark.createDataFrame([(1, 9), (2, 9), (3, 9)], ddl), 0)
    batch = spark.createDataFrame([(1, 4), (2, 5)], ddl)
    sink.upsert(batch.where("zone = 1"), 1)  # all that a stopped write got done
    assert sorted(map(tuple, sink.read(spark).collect())) == [(1, 4), (2, 9), (3, 9)]
    sink.upsert(batch, 1)
    assert sorted(map(tuple, sink.read(spark).collect())) == [(1, 4), (2, 5), (3, 9)]


def test_longest_session_follows_a_growing_topic(spark, sf001):
    """The leader, kept up to date while files arrive, equals the best of the
    batch sessions, and a run without news leaves it unchanged."""
    from tripflow.operators.ranking import top_k
    from tripflow.sources.topic import read_topic
    from tripflow.streaming.jobs import location_sessions, update_longest_session
    from tripflow.tables import TOPIC, table_path

    root = new_root()
    topic = read_topic(spark, table_path(sf001, TOPIC))
    want = top_k(location_sessions(spark, sf001),
                 [F.col("trip_count").desc(), F.col("window_start").asc(), F.col("PULocationID").asc_nulls_last()], 1)
    for k in range(2):
        topic.where(F.col("offset") % 2 == k).coalesce(1).write.parquet(f"{root}/topic/part-{k}")
        got = update_longest_session(spark, f"{root}/topic/*/*.parquet", f"{root}/run")
    assert got.collect() == want.collect()
    assert update_longest_session(spark, f"{root}/topic/*/*.parquet", f"{root}/run").collect() == want.collect()


def test_session_windows_on_a_stream_emit_closed_sessions(spark):
    from tripflow.streaming.sinks import append_files, read_sink, run_until_caught_up
    from tripflow.streaming.windows import session_counts, with_event_time

    root = new_root()
    # 0 and 300 are exactly one gap apart and join; 601 starts a new session;
    # 5000 moves the watermark past the first two sessions' ends
    _land(spark, f"{root}/topic", [[0], [300, 601], [5000], [5001]])
    rows = decoded_green_trips(read_topic_stream(spark, f"{root}/topic/*/*.parquet", files_per_trigger=1))
    out = session_counts(with_event_time(rows, delay="5 seconds"), gap="5 minutes")
    run_until_caught_up(spark, [append_files(out, f"{root}/sessions", f"{root}/ck")])
    got = {int((r["window_start"] - BASE).total_seconds()): r["trip_count"]
           for r in read_sink(spark, f"{root}/sessions", out.schema).collect()}
    assert got == {0: 2, 601: 1}


def _update_counts(spark, root, size="10 seconds", delay="5 seconds"):
    from tripflow.streaming.sinks import for_each_batch, run_until_caught_up
    from tripflow.streaming.windows import trip_counts, with_event_time

    rows = decoded_green_trips(read_topic_stream(spark, f"{root}/topic/*/*.parquet", files_per_trigger=1))
    out = trip_counts(with_event_time(rows, delay=delay), size, keys=())
    sink = KeyedParquetSink(f"{root}/sink", ["window_start"])
    run_until_caught_up(spark, [for_each_batch(out, sink.upsert, f"{root}/ck")])
    return sink.read(spark)


def test_update_mode_emits_open_windows_and_still_drops_late_events(spark):
    root = new_root()
    _land(spark, f"{root}/topic", [[7], [12], [4], [30], [31], [3]])
    assert _counts(_update_counts(spark, root)) == {0: 2, 10: 1, 30: 2}


def test_the_drop_lags_one_micro_batch(spark):
    root = new_root()
    _land(spark, f"{root}/topic", [[7], [30], [3]])
    rows = decoded_green_trips(read_topic_stream(spark, f"{root}/topic/*/*.parquet", files_per_trigger=1))
    out = run_drop_late(spark, rows, f"{root}/run", size="10 seconds", delay="5 seconds")
    # 3 arrives after the watermark reached 25 but is still counted
    assert _counts(out) == {0: 2}


def test_a_sentinel_event_closes_the_real_windows(spark):
    root = new_root()
    _land(spark, f"{root}/topic", [[7], [12], [100000]])
    rows = decoded_green_trips(read_topic_stream(spark, f"{root}/topic/*/*.parquet", files_per_trigger=1))
    out = run_drop_late(spark, rows, f"{root}/run", size="10 seconds", delay="5 seconds")
    got = _counts(out)
    assert {k: v for k, v in got.items() if k < 100} == {0: 1, 10: 1}


def test_windowed_upserts_resume_from_their_checkpoint(spark):
    root = new_root()
    nxt = _land(spark, f"{root}/topic", [[7], [12]])
    assert _counts(_update_counts(spark, root, delay="1 hour")) == {0: 1, 10: 1}
    _land(spark, f"{root}/topic", [[8]], start_offset=nxt)
    assert _counts(_update_counts(spark, root, delay="1 hour")) == {0: 2, 10: 1}


def test_late_event_jobs_take_topic_files_in_order_of_arrival(spark):
    from tripflow.streaming.jobs import late_event_correction_windows, late_event_drop_windows

    root = new_root()
    for i, seconds in enumerate([10, 70, 20, 130, 15, 16, 17, 18]):
        row = ("green-trips", 0, i, BASE, _message(seconds))
        spark.createDataFrame([row], TOPIC_DDL).coalesce(1).write.mode("append").parquet(f"{root}/topic_records.parquet")
    # 20 arrives while window 0 is open; 15 to 18 arrive after it closed, but
    # within ten minutes
    assert _counts(late_event_drop_windows(spark, root)) == {0: 2, 60: 1}
    assert _counts(late_event_correction_windows(spark, root)) == {0: 6, 60: 1, 120: 1}

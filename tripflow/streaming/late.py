"""Tumbling windows under late data.

Two policies for events that arrive after their window's time has passed:

* drop: a watermark trails the largest event time by ``delay``; in append
  mode each window is emitted once, when the watermark passes its end, and
  events behind the watermark are discarded;
* correct: the watermark trails by ``delay + lateness``; in update mode a
  published window is revised by events arriving within that bound (the
  revision replaces the row in a keyed sink), and later events are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.sinks.keyed import KeyedParquetSink
from tripflow.streaming.sinks import append_files, for_each_batch, read_sink, run_in_steps
from tripflow.streaming.windows import trip_counts, with_event_time

COLUMNS = ["window_start", "window_end", "num_trips"]


def _seconds(text: str) -> int:
    n, unit = text.split()
    scale = {"second": 1, "seconds": 1, "minute": 60, "minutes": 60, "hour": 3600, "hours": 3600}[unit]
    return int(n) * scale


def drop_late_windows(rows: DataFrame, size: str = "1 minute", delay: str = "5 seconds") -> DataFrame:
    """Window counts that are final when emitted (append mode)."""
    return trip_counts(with_event_time(rows, delay=delay), size, keys=()).select(*COLUMNS)


def correct_late_windows(rows: DataFrame, size: str = "1 minute", delay: str = "5 seconds",
                         lateness: str = "10 minutes") -> DataFrame:
    """Window counts revised within an allowed lateness (update mode)."""
    bound = f"{_seconds(delay) + _seconds(lateness)} seconds"
    return trip_counts(with_event_time(rows, delay=bound), size, keys=()).select(*COLUMNS)


def run_drop_late(spark: SparkSession, rows: DataFrame, base: str, size: str = "1 minute",
                  delay: str = "5 seconds") -> DataFrame:
    """Run :func:`drop_late_windows` into an append-only file sink; returns
    the windows emitted so far."""
    out = drop_late_windows(rows, size, delay)
    run_in_steps(spark, [append_files(out, f"{base}/windows", f"{base}/_checkpoint")])
    return read_sink(spark, f"{base}/windows", out.schema)


def run_correct_late(spark: SparkSession, rows: DataFrame, base: str, size: str = "1 minute",
                     delay: str = "5 seconds", lateness: str = "10 minutes") -> DataFrame:
    """Run :func:`correct_late_windows` into a sink keyed by window start;
    returns the sink."""
    out = correct_late_windows(rows, size, delay, lateness)
    sink = KeyedParquetSink(f"{base}/windows", ["window_start"])
    run_in_steps(spark, [for_each_batch(out, sink.upsert, f"{base}/_checkpoint")])
    got = sink.read(spark)
    return (got if got is not None else spark.createDataFrame([], out.schema)).select(*COLUMNS)

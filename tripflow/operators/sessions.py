"""Inactivity-gap sessions per key, safe for hot keys.

Events of one key form a session while each gap to the next event is at
most ``gap``; a gap of exactly ``gap`` joins, a longer one splits.

Spark's ``session_window`` sends every event of a key to one task. Here a
key's events are cut at fixed times, so a key holding a third of all rows is
spread over many tasks. What a slice needs from earlier ones, the latest end
and the number of sessions begun, comes from one row per key and slice.
Inputs may be single events or already-formed sessions (intervals with
counts), which lets a stream merge new events into stored sessions with the
same code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.timefmt import epoch_micros

_MICROS = 1_000_000
# Length of the time slices a key's events are cut into.
SLICE_SECONDS = 3600


def _earlier(slices: DataFrame, value, name: str) -> DataFrame:
    """Aggregate ``value`` over all earlier slices of each key."""
    before = Window.partitionBy("k").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    return slices.select(F.col("k").alias("_k"), F.col("slice").alias("_slice"), value.over(before).alias(name))


def _with(rows: DataFrame, earlier: DataFrame) -> DataFrame:
    same = rows["k"].eqNullSafe(earlier["_k"]) & (rows["slice"] == earlier["_slice"])
    return rows.join(earlier, same).drop("_k", "_slice")


def merge_gap_intervals(df: DataFrame, key: str, start: str, end: str, count: str,
                        gap_seconds: int) -> DataFrame:
    """Merge intervals ``[start, end]`` (epoch microseconds) with weights
    ``count`` into sessions per ``key``: consecutive intervals of a key join
    while the next start is at most ``gap_seconds`` after the latest end so
    far. Returns ``key, start, end, count`` per session."""
    gap = int(gap_seconds * _MICROS)
    rows = df.select(
        F.col(key).alias("k"),
        F.col(start).cast("long").alias("s"),
        F.col(end).cast("long").alias("e"),
        F.col(count).cast("long").alias("n"),
    ).withColumn("slice", F.floor(F.col("s") / (SLICE_SECONDS * _MICROS)))
    ends = rows.groupBy("k", "slice").agg(F.max("e").alias("last"))
    rows = _with(rows, _earlier(ends, F.max("last"), "earlier_end"))
    order = Window.partitionBy("k", "slice").orderBy("s", "e")
    latest = F.greatest("earlier_end", F.max("e").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    rows = rows.withColumn("new", F.when(F.col("s") - latest <= gap, 0).otherwise(1))
    begun = rows.groupBy("k", "slice").agg(F.sum("new").alias("begun"))
    rows = rows.withColumn("own", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    rows = _with(rows, _earlier(begun, F.sum("begun"), "earlier_begun"))
    session = F.col("own") + F.coalesce("earlier_begun", F.lit(0))
    merged = rows.groupBy("k", session.alias("session")).agg(
        F.min("s").alias("s"), F.max("e").alias("e"), F.sum("n").alias("n"))
    return merged.select(
        F.col("k").alias(key), F.col("s").alias(start), F.col("e").alias(end), F.col("n").alias(count)
    )


def gap_sessions(events: DataFrame, key: str, ts: str, gap_seconds: int,
                 count_col: str = "trip_count") -> DataFrame:
    """Sessions of events per ``key`` by inactivity gap. Returns ``key``,
    ``window_start`` (first event), ``window_end`` (last event plus the gap)
    and the number of events. Events at the same key and time are
    pre-aggregated before the shuffle."""
    ev = (
        events.where(F.col(ts).isNotNull())
        .groupBy(key, ts)
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(key, epoch_micros(ts).alias("_s"), epoch_micros(ts).alias("_e"), "_n")
    )
    merged = merge_gap_intervals(ev, key, "_s", "_e", "_n", gap_seconds)
    epoch = F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return merged.select(
        F.col(key),
        F.timestamp_add("MICROSECOND", F.col("_s"), epoch).alias("window_start"),
        F.timestamp_add("MICROSECOND", F.col("_e") + F.lit(int(gap_seconds * _MICROS)), epoch).alias("window_end"),
        F.col("_n").alias(count_col),
    )

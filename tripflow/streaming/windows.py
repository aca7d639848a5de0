"""Event-time windows over trip rows (batch or streaming).

Trip times are wall times (``TIMESTAMP_NTZ``). Windows and watermarks need
instants, so the event time is read as a UTC instant, windows are formed on
it, and their bounds are turned back into wall times. Clock-aligned windows
(hours, five minutes from midnight) follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.money import MONEY
from tripflow.functions.timefmt import instant_to_wall, wall_to_instant

EVENT_TIME = "event_time"


def with_event_time(df: DataFrame, ts: str = "pickup_datetime", delay: str | None = None) -> DataFrame:
    """Add ``event_time`` (the wall time ``ts`` as a UTC instant) and, with
    ``delay``, a watermark trailing the largest event time seen by it."""
    out = df.withColumn(EVENT_TIME, wall_to_instant(ts))
    return out.withWatermark(EVENT_TIME, delay) if delay else out


def window_bounds(w: Column | None = None) -> list[Column]:
    """Window start and end as wall times."""
    w = F.col("window") if w is None else w
    return [instant_to_wall(w["start"]).alias("window_start"), instant_to_wall(w["end"]).alias("window_end")]


def windowed(df: DataFrame, size: str, slide: str | None = None, keys: Sequence[str] = (),
             measures: dict[str, Column] | None = None) -> DataFrame:
    """Aggregate rows with ``event_time`` per window (tumbling, or sliding
    every ``slide``) and ``keys`` (NULL a group of its own). The default
    measure counts rows as ``num_trips``."""
    w = F.window(EVENT_TIME, size, slide) if slide else F.window(EVENT_TIME, size)
    ms = measures or {"num_trips": F.count(F.lit(1))}
    agg = df.groupBy(w.alias("window"), *keys).agg(*[m.alias(n) for n, m in ms.items()])
    return agg.select(*window_bounds(), *keys, *ms.keys())


def exact_tip_total(col: str = "tip_amount") -> Column:
    """Sum of tips as an exact decimal (NULL if all are NULL), for windows;
    turn into a double when reading the result."""
    return F.sum(F.col(col).cast(MONEY))


def trip_counts(df: DataFrame, size: str, keys: Sequence[str] = ("PULocationID",), slide: str | None = None) -> DataFrame:
    """Rows per window (and ``keys``) as ``num_trips``."""
    return windowed(df, size, slide, keys)


def tip_totals(df: DataFrame, size: str = "1 hour") -> DataFrame:
    """Exact tip total per window as ``total_tips``."""
    out = windowed(df, size, measures={"total_tips": exact_tip_total()})
    return out.withColumn("total_tips", F.col("total_tips").cast("double"))


def revenue_totals(df: DataFrame, size: str = "1 hour", keys: Sequence[str] = ("PULocationID",)) -> DataFrame:
    """Trips and exact revenue per window and ``keys``."""
    out = windowed(df, size, keys=keys, measures={
        "num_trips": F.count(F.lit(1)),
        "total_revenue": F.sum(F.col("total_amount").cast(MONEY)),
    })
    return out.withColumn("total_revenue", F.col("total_revenue").cast("double"))


def session_counts(df: DataFrame, key: str = "PULocationID", gap: str = "5 minutes") -> DataFrame:
    """Rows per inactivity session and ``key`` with Spark's session windows
    (rows with ``event_time``). On a stream with a watermark, append mode
    emits each session once the watermark passes its end; events exactly
    one gap apart fall in one session. For a complete answer over data with
    hot keys in batch, see :func:`tripflow.operators.sessions.gap_sessions`."""
    w = F.session_window(EVENT_TIME, gap)
    agg = df.groupBy(key, w.alias("window")).agg(F.count(F.lit(1)).alias("trip_count"))
    return agg.select(key, *window_bounds(), "trip_count")

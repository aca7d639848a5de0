"""Streaming and topic jobs over the trip message topics.

Jobs read the landed topic table of ``root`` (the same rows a Kafka source
gives). Streaming jobs run until they have caught up with the topic as it
stood at start and return their sink's contents. Started again with the same
folder, they resume from their checkpoints.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.money import MONEY, round_money
from tripflow.functions.timefmt import epoch_micros
from tripflow.operators.ranking import top_k, top_k_per_group
from tripflow.operators.sessions import gap_sessions
from tripflow.sinks.keyed import KeyedParquetSink, SingleRowSink
from tripflow.sources.landed_topic import read_landed_stream
from tripflow.sources.topic import GREEN_TRIPS, read_topic, read_topic_stream, table_glob
from tripflow.streaming.decode import (
    GREEN_COLUMNS,
    RIDE_COLUMNS,
    decoded_green_trips,
    decoded_rides,
    green_trips,
    quarantine,
    rides,
)
from tripflow.streaming.late import run_correct_late, run_drop_late
from tripflow.streaming.sinks import append_files, for_each_batch, read_sink, run_in_steps, run_until_caught_up
from tripflow.streaming.windows import revenue_totals, tip_totals, trip_counts, with_event_time
from tripflow.tables import TOPIC, table_path
from tripflow.workspace import new_run_dir

SESSION_GAP_SECONDS = 300


def topic_source(root: str) -> str:
    """Stream source path of the landed topic table."""
    return table_glob(table_path(root, TOPIC))


def topic_batch(spark: SparkSession, root: str, topic: str | None = None) -> DataFrame:
    """The landed topic table of ``root``, optionally one topic, as a batch frame."""
    return read_topic(spark, table_path(root, TOPIC), topic)


# ---------------------------------------------------------------- decoding


def decode_stream(spark: SparkSession, source: str, base: str, kind: str = "green") -> DataFrame:
    """Stream a topic into a table of typed rows and a quarantine of the
    undecodable messages (two exactly-once file sinks); returns the rows."""
    msgs = read_topic_stream(spark, source)
    decoded = green_trips(msgs) if kind == "green" else rides(msgs)
    columns = GREEN_COLUMNS if kind == "green" else RIDE_COLUMNS
    rows = decoded.where("decodable").select(*columns)
    bad = quarantine(decoded)
    run_until_caught_up(spark, [
        append_files(rows, f"{base}/rows", f"{base}/_checkpoints/rows"),
        append_files(bad, f"{base}/quarantine", f"{base}/_checkpoints/quarantine"),
    ])
    return read_sink(spark, f"{base}/rows", rows.schema)


def decode_trip_messages(spark: SparkSession, root: str) -> DataFrame:
    """Job: green-trips messages from the earliest offsets into typed rows,
    undecodable ones quarantined."""
    return decode_stream(spark, topic_source(root), new_run_dir(spark, "green_decoded"), "green")


def ride_stream_to_table(spark: SparkSession, root: str) -> DataFrame:
    """Job: ride messages streamed into a table with the epoch-millisecond
    pickup turned into a wall time."""
    return decode_stream(spark, topic_source(root), new_run_dir(spark, "rides_table"), "rides")


def from_timestamp(messages: DataFrame, start: datetime) -> DataFrame:
    """Messages from the first offset appended at or after ``start`` in each
    partition, including later offsets with earlier timestamps. The start
    offsets are one small aggregate (one row per partition)."""
    instant = F.timestamp_seconds(F.lit(start.replace(tzinfo=timezone.utc).timestamp()))
    starts = messages.where(F.col("timestamp") >= instant).groupBy("topic", "partition").agg(
        F.min("offset").alias("_start"))
    return messages.join(starts, ["topic", "partition"]).where(F.col("offset") >= F.col("_start")).drop("_start")


def decode_from_timestamp(spark: SparkSession, root: str,
                          start: datetime = datetime(2024, 6, 15)) -> DataFrame:
    """Job: read green-trips from the first message at or after ``start``
    (UTC) in every partition; undecodable messages are written to a
    quarantine table, the typed rows returned."""
    decoded = green_trips(from_timestamp(topic_batch(spark, root, GREEN_TRIPS), start))
    quarantine(decoded).write.mode("overwrite").parquet(new_run_dir(spark, "green_quarantine"))
    return decoded.where("decodable").select(*GREEN_COLUMNS)


def stream_from_timestamp(spark: SparkSession, root: str, base: str, start: datetime = datetime(2024, 6, 15), steps: int = 8) -> DataFrame:
    """The rows of :func:`decode_from_timestamp` as a stream into tables under
    ``base``, which also get the undecodable messages. Run again with the same
    ``base``, it adds what the topic got since."""
    for name, pick in (("rows", lambda m: m.where("decodable").select(*GREEN_COLUMNS)), ("quarantine", quarantine)):
        checkpoint = f"{base}/_checkpoints/{name}"
        picked = pick(green_trips(read_landed_stream(spark, table_path(root, TOPIC), GREEN_TRIPS, checkpoint, start, steps)))
        run_in_steps(spark, [append_files(picked, f"{base}/{name}", checkpoint)])
        if name == "rows":
            schema = picked.schema
    return read_sink(spark, f"{base}/rows", schema)


# ---------------------------------------------------------------- topic profiles


def topic_first_messages(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The ``n`` lowest offsets of every topic partition, value as text."""
    msgs = topic_batch(spark, root)
    first = top_k_per_group(msgs, ["topic", "partition"], [F.col("offset").asc()], n)
    return first.select("topic", "partition", "offset", F.col("value").cast("string").alias("value"))


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Per topic: messages, distinct value byte strings, and the difference."""
    per = topic_batch(spark, root).groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("value").alias("distinct_values"))
    return per.withColumn("duplicates", F.col("messages") - F.col("distinct_values"))


def lateness_profile(events: DataFrame, bucket_offsets: int = 100_000) -> DataFrame:
    """Per topic and partition, how far event times run behind the latest
    event time at lower offsets.

    Offsets of a partition are cut into buckets of ``bucket_offsets``: the
    running maximum is taken inside each bucket (a bounded window), and the
    maximum of all earlier buckets (one row per bucket) is carried in, so a
    partition holding a third of the topic is still spread over many tasks.
    """
    ev = events.select("topic", "partition", "offset", epoch_micros("event_time_wall").alias("t"),
                       F.floor(F.col("offset") / bucket_offsets).alias("bucket"))
    inside = Window.partitionBy("topic", "partition", "bucket").orderBy("offset").rowsBetween(
        Window.unboundedPreceding, -1)
    local = ev.withColumn("prev_local", F.max("t").over(inside))
    bucket_max = ev.groupBy("topic", "partition", "bucket").agg(F.max("t").alias("bmax"))
    earlier = Window.partitionBy("topic", "partition").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = bucket_max.withColumn("prev_buckets", F.max("bmax").over(earlier)).drop("bmax")
    joined = local.join(carried, ["topic", "partition", "bucket"])
    prev = F.greatest("prev_local", "prev_buckets")
    late = F.greatest(F.coalesce(prev - F.col("t"), F.lit(0)), F.lit(0)) / F.lit(1_000_000.0)
    per = joined.withColumn("lateness", late)
    return per.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("lateness") > 5).alias("late_over_5s"),
        F.count_if(F.col("lateness") > 600).alias("late_over_10min"),
        F.max("lateness").alias("max_lateness_seconds"),
    )


def stream_lateness_profile(spark: SparkSession, root: str) -> DataFrame:
    """Job: lateness profile of the decodable messages of both topics."""
    msgs = topic_batch(spark, root)
    g = green_trips(msgs).where("decodable").select("topic", "partition", "offset",
                                                    F.col("pickup_datetime").alias("event_time_wall"))
    r = rides(msgs).where("decodable").select("topic", "partition", "offset",
                                             F.col("pickup_datetime").alias("event_time_wall"))
    return lateness_profile(g.unionByName(r))


# ---------------------------------------------------------------- running count


def long_trip_running_count(spark: SparkSession, root: str, threshold: float = 5.0) -> DataFrame:
    """Job: a running count of green-trip messages longer than
    ``threshold`` miles, kept in a one-row table updated every micro-batch."""
    base = new_run_dir(spark, "long_trips")
    sink = SingleRowSink(f"{base}/count")
    rows = decoded_green_trips(read_topic_stream(spark, topic_source(root)))
    counts = rows.where(F.col("trip_distance") > threshold).agg(F.count(F.lit(1)).alias("long_trips"))
    run_until_caught_up(spark, [
        for_each_batch(counts, lambda df, _id: sink.replace(df), f"{base}/_checkpoint", mode="complete")
    ])
    out = sink.read(spark)
    if out is None:
        return spark.createDataFrame([(0,)], "long_trips bigint")
    return out


# ---------------------------------------------------------------- windowed upserts


def upsert_windows(spark: SparkSession, root: str, base: str, kind: str, aggregate, keys: list[str],
                   columns: list[str], watermark: str | None = None) -> DataFrame:
    """Stream decoded rows through a windowed aggregate in update mode and
    upsert each micro-batch's changed windows into a keyed sink on
    ``keys``. Without a watermark every message counts however late (state
    grows with the number of windows, not with the data)."""
    msgs = read_topic_stream(spark, topic_source(root))
    rows = decoded_green_trips(msgs) if kind == "green" else decoded_rides(msgs)
    agg = aggregate(with_event_time(rows, delay=watermark)).select(*columns)
    sink = KeyedParquetSink(f"{base}/sink", keys)
    run_until_caught_up(spark, [for_each_batch(agg, sink.upsert, f"{base}/_checkpoint")])
    out = sink.read(spark)
    return (out if out is not None else spark.createDataFrame([], agg.schema)).select(*columns)


def pickup_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Job: green-trip messages per five-minute window and pickup zone,
    upserted on (window_start, PULocationID), reading the topic up to its
    end as of the start."""
    return upsert_windows(spark, root, new_run_dir(spark, "pickup_windows"), "green",
                          lambda d: trip_counts(d, "5 minutes"), ["window_start", "PULocationID"],
                          ["window_start", "PULocationID", "num_trips"])


def hourly_tip_totals(spark: SparkSession, root: str) -> DataFrame:
    """Job: total tips of green-trip messages per clock hour, upserted on
    window_start."""
    return upsert_windows(spark, root, new_run_dir(spark, "hourly_tips"), "green",
                          lambda d: tip_totals(d, "1 hour"), ["window_start"],
                          ["window_start", "window_end", "total_tips"])


def hourly_revenue_upsert(spark: SparkSession, root: str, lateness: str | None = None) -> DataFrame:
    """Job: trips and revenue of ride messages per hour and pickup zone,
    upserted on (window_start, PULocationID). By default every message
    counts however late; with ``lateness`` (such as ``'1 hour'``) windows
    are revised only within that bound and their state is then dropped."""
    return upsert_windows(spark, root, new_run_dir(spark, "hourly_revenue"), "rides",
                          lambda d: revenue_totals(d, "1 hour"), ["window_start", "PULocationID"],
                          ["window_start", "PULocationID", "num_trips", "total_revenue"], watermark=lateness)


def busiest_pickup_window(spark: SparkSession, root: str) -> DataFrame:
    """The zone and five-minute window with the most green-trip messages
    (ties: earliest window, then smallest zone, NULL last)."""
    counts = trip_counts(with_event_time(decoded_green_trips(topic_batch(spark, root))), "5 minutes")
    return top_k(counts.select("window_start", "PULocationID", "num_trips"),
                 [F.col("num_trips").desc(), F.col("window_start").asc(), F.col("PULocationID").asc_nulls_last()], 1)


def top_tip_hour(spark: SparkSession, root: str) -> DataFrame:
    """The hour with the highest total tips (ties: earliest)."""
    tips = tip_totals(with_event_time(decoded_green_trips(topic_batch(spark, root))), "1 hour")
    return top_k(tips.where(F.col("total_tips").isNotNull()),
                 [F.col("total_tips").desc(), F.col("window_start").asc()], 1)


def window_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per hourly window of the ride revenue: zones, trips and revenue
    rounded half away from zero to cents."""
    per_zone = revenue_totals(with_event_time(decoded_rides(topic_batch(spark, root))), "1 hour")
    return per_zone.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("locations"),
        F.sum("num_trips").cast("bigint").alias("total_trips"),
        round_money(F.sum(F.col("total_revenue").cast(MONEY))).alias("revenue"),
    )


def sliding_hour_trips(spark: SparkSession, root: str) -> DataFrame:
    """Ride messages per pickup zone in one-hour windows sliding every
    fifteen minutes."""
    counts = trip_counts(with_event_time(decoded_rides(topic_batch(spark, root))), "1 hour",
                         slide="15 minutes")
    return counts.select("window_start", "window_end", "PULocationID", "num_trips")


# ---------------------------------------------------------------- sessions


def _sessions(trips: DataFrame, gap_seconds: int) -> DataFrame:
    return gap_sessions(trips, "PULocationID", "pickup_datetime", gap_seconds).select(
        "PULocationID", "window_start", "window_end", "trip_count")


def location_sessions(spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Sessions of green-trip messages per pickup zone, split by more than
    ``gap_seconds`` without a trip."""
    return _sessions(decoded_green_trips(topic_batch(spark, root)), gap_seconds)


def update_longest_session(spark: SparkSession, source: str, base: str,
                           gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Bring the leader under ``base`` up to date with the topic at
    ``source`` and return it.

    New trips are appended to a table exactly once, and micro-batches read no
    history. Late trips can join sessions of any age, so the leader is taken
    from all stored trips, once per run.
    """
    trips = decoded_green_trips(read_topic_stream(spark, source)).select("PULocationID", "pickup_datetime")
    run_until_caught_up(spark, [append_files(trips, f"{base}/trips", f"{base}/_checkpoint")])
    sessions = _sessions(read_sink(spark, f"{base}/trips", trips.schema), gap_seconds)
    leader = SingleRowSink(f"{base}/leader")
    leader.replace(top_k(sessions, [
        F.col("trip_count").desc(), F.col("window_start").asc(), F.col("PULocationID").asc_nulls_last()], 1))
    return leader.read(spark)


def longest_session(spark: SparkSession, root: str, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Job: stream green-trip messages and hold the single session with the
    most trips (ties: earliest start, then smallest zone, NULL last) in a
    one-row sink."""
    return update_longest_session(spark, topic_source(root), new_run_dir(spark, "longest_session"), gap_seconds)


# ---------------------------------------------------------------- late events


def _green_in_steps(spark: SparkSession, root: str, base: str) -> DataFrame:
    return decoded_green_trips(read_landed_stream(spark, table_path(root, TOPIC), GREEN_TRIPS, f"{base}/_checkpoint"))


def late_event_drop_windows(spark: SparkSession, root: str) -> DataFrame:
    """Job: green-trip messages per one-minute window, each window emitted
    once; events more than five seconds behind an earlier micro-batch's
    latest are dropped."""
    base = new_run_dir(spark, "late_drop")
    return run_drop_late(spark, _green_in_steps(spark, root, base), base)


def late_event_correction_windows(spark: SparkSession, root: str) -> DataFrame:
    """Job: green-trip messages per one-minute window, where events up to ten
    minutes late revise windows already published."""
    base = new_run_dir(spark, "late_correct")
    return run_correct_late(spark, _green_in_steps(spark, root, base), base)

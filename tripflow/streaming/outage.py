"""A ride table that survives an outage of its stream: the stream restarts at
the end of the topic, and a batch job loads what it missed.

Every load owns the folders it writes, named for it, so a micro-batch or a
backfill that runs again replaces its own rows and adds none twice.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.sources.landed_topic import offset_at, read_landed_stream
from tripflow.sources.topic import RIDES, read_topic
from tripflow.streaming.decode import RIDE_COLUMNS, quarantine, rides
from tripflow.streaming.reference_sql import RIDES_WITH_OFFSETS_SQL
from tripflow.streaming.sinks import for_each_batch, run_in_steps
from tripflow.tables import TOPIC, table_path
from tripflow.workspace import new_run_dir

STOPPED, RESTARTED = datetime(2024, 6, 14, 14), datetime(2024, 6, 17, 8)
STORED_COLUMNS = ["partition", "offset", *RIDE_COLUMNS]


def store_rides(messages: DataFrame, base: str, loaded_by: str, load: str) -> StructType:
    """Write the decodable messages of one load to the table under ``base`` and
    the others to its quarantine, in place of what the same load wrote before.
    Returns the schema of the table."""
    decoded = rides(messages)
    rows = decoded.where("decodable").select(*STORED_COLUMNS)
    rows.write.mode("overwrite").parquet(f"{base}/rides/loaded_by={loaded_by}/load={load}")
    quarantine(decoded).write.mode("overwrite").parquet(f"{base}/quarantine/loaded_by={loaded_by}/load={load}")
    return StructType(rows.schema.fields).add("loaded_by", "string").add("load", "string")


def run_live(spark: SparkSession, root: str, base: str, run: str, start: datetime | None = None, until: datetime | None = None) -> None:
    """Stream rides into the table until the stream has caught up or, with
    ``until``, stops there. A new ``run`` begins at ``start``; one that ran
    before goes on where it was."""
    checkpoint = f"{base}/_checkpoints/{run}"
    messages = read_landed_stream(spark, table_path(root, TOPIC), RIDES, checkpoint, start, until=until)
    run_in_steps(spark, [for_each_batch(messages, lambda batch, number: store_rides(batch, base, "live", f"{run}-{number}"), checkpoint)])


def backfill(spark: SparkSession, root: str, base: str, stopped: datetime, restarted: datetime) -> StructType:
    """Load the messages between the offsets where the stream stopped and where
    it restarted. Run again, it changes nothing."""
    messages = read_topic(spark, table_path(root, TOPIC), RIDES)
    end = F.max("offset") + 1
    cuts = messages.groupBy("partition").agg(F.coalesce(offset_at(stopped), end).alias("first"), F.coalesce(offset_at(restarted), end).alias("end"))
    missed = messages.join(cuts, "partition").where((F.col("offset") >= F.col("first")) & (F.col("offset") < F.col("end")))
    return store_rides(missed.select(*messages.columns), base, "backfill", f"{stopped:%Y%m%dT%H%M%S}-{restarted:%Y%m%dT%H%M%S}")


def outage_gap_backfill(spark: SparkSession, root: str, stopped: datetime = STOPPED, restarted: datetime = RESTARTED) -> DataFrame:
    """Job: stream rides until ``stopped`` and again from ``restarted`` (UTC),
    load the gap with a batch job, and return the table with what loaded each
    row."""
    base = new_run_dir(spark, "rides_outage")
    run_live(spark, root, base, "first", until=stopped)
    run_live(spark, root, base, "second", start=restarted)
    schema = backfill(spark, root, base, stopped, restarted)
    return spark.read.schema(schema).parquet(f"{base}/rides").select("partition", "offset", "loaded_by", *RIDE_COLUMNS)


# Reference SQL (DuckDB): the cuts are offsets, found by append time.
OUTAGE_GAP_BACKFILL_SQL = f"""
WITH cuts AS (
  SELECT "partition", coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '{STOPPED}+00'), max("offset") + 1) AS first,
         coalesce(min("offset") FILTER (WHERE "timestamp" >= TIMESTAMPTZ '{RESTARTED}+00'), max("offset") + 1) AS second
  FROM topic_records WHERE topic = 'rides' GROUP BY "partition")
SELECT "partition", "offset", CASE WHEN "offset" >= first AND "offset" < second THEN 'backfill' ELSE 'live' END AS loaded_by,
       PULocationID, DOLocationID, trip_distance, total_amount, pickup_datetime
FROM ({RIDES_WITH_OFFSETS_SQL}) r JOIN cuts USING ("partition")
"""

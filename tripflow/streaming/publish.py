"""Publish trip records as JSON messages on a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.messages import GREEN_TRIP_MESSAGE, decode_json
from tripflow.functions.timefmt import WALL_SECONDS, format_timestamp
from tripflow.operators.projections import fill_defaults
from tripflow.sources.monthly import scan_monthly_files
from tripflow.workspace import new_run_dir


def green_trip_messages(green: DataFrame) -> DataFrame:
    """One JSON message per green trip row with the eight message fields:
    times as ``yyyy-MM-dd HH:mm:ss`` text, ids and passengers as integers (a
    missing passenger count becomes 1), amounts unchanged."""
    filled = fill_defaults(green, {"passenger_count": 1.0})
    fields = F.struct(
        format_timestamp("lpep_pickup_datetime", WALL_SECONDS).alias("lpep_pickup_datetime"),
        format_timestamp("lpep_dropoff_datetime", WALL_SECONDS).alias("lpep_dropoff_datetime"),
        F.col("PULocationID").cast("int").alias("PULocationID"),
        F.col("DOLocationID").cast("int").alias("DOLocationID"),
        F.col("passenger_count").cast("int").alias("passenger_count"),
        F.col("trip_distance").cast("double").alias("trip_distance"),
        F.col("tip_amount").cast("double").alias("tip_amount"),
        F.col("total_amount").cast("double").alias("total_amount"),
    )
    return filled.select(F.to_json(fields, {"ignoreNullFields": "false"}).alias("value"))


def publish_to_files(messages: DataFrame, folder: str) -> None:
    """Append messages to a file topic: JSON lines, one message per line."""
    messages.write.mode("append").text(folder)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Publish messages to a Kafka topic (needs the Kafka connector)."""
    (messages.write.format("kafka").option("kafka.bootstrap.servers", servers)
     .option("topic", topic).save())


def decode_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read a file topic back: each message and its decoded fields."""
    msgs = spark.read.text(folder)
    m = decode_json(F.col("value"), GREEN_TRIP_MESSAGE)
    return msgs.select("value", *[m[f.name].alias(f.name) for f in GREEN_TRIP_MESSAGE.fields])


def publish_trip_messages(spark: SparkSession, root: str, month: str = "2024-03") -> DataFrame:
    """Job: publish one month of green trips to a file topic and return the
    messages as published, with their decoded fields."""
    folder = new_run_dir(spark, "green_topic")
    publish_to_files(green_trip_messages(scan_monthly_files(spark, root, "green", [month])), folder)
    return decode_published(spark, folder)


# Reference SQL (DuckDB): the decoded fields of the published messages.
PUBLISHED_FIELDS_SQL = """
SELECT strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_pickup_datetime,
       strftime(lpep_dropoff_datetime, '%Y-%m-%d %H:%M:%S') AS lpep_dropoff_datetime,
       PULocationID, DOLocationID, CAST(coalesce(passenger_count, 1) AS INTEGER) AS passenger_count,
       trip_distance, tip_amount, total_amount
FROM green_trips WHERE source_file = 'green_tripdata_2024-03.parquet'
"""

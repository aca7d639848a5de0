"""Message topics.

A topic is read as rows ``(topic, partition, offset, timestamp, value)``,
the shape Spark's Kafka source gives. The same rows can come from a Kafka
broker or from files of landed messages; the jobs downstream do not care.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


TOPIC_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("value", BinaryType()),
    ]
)

GREEN_TRIPS = "green-trips"
RIDES = "rides"


def read_topic(spark: SparkSession, path: str, topic: str | None = None) -> DataFrame:
    """Batch read of landed messages (Parquet files of the topic schema).
    A scan with fewer splits than cores is spread before decoding."""
    df = spark.read.schema(TOPIC_SCHEMA).parquet(path)
    return df.where(F.col("topic") == topic) if topic else df


def read_topic_stream(spark: SparkSession, path: str, topic: str | None = None,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of landed message files: files are taken in arrival
    order, ``files_per_trigger`` at a time. ``path`` may be a folder or a
    glob."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    df = reader.parquet(path)
    return df.where(F.col("topic") == topic) if topic else df


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      starting: str = "earliest", starting_timestamp: int | None = None) -> DataFrame:
    """Streaming read from a Kafka broker (needs the Kafka connector on the
    classpath): from the earliest or latest offsets, or from the first offset
    at or after ``starting_timestamp`` (epoch milliseconds) in every
    partition."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers).option(
        "subscribe", topic
    )
    if starting_timestamp is not None:
        reader = reader.option("startingTimestamp", str(starting_timestamp))
    else:
        reader = reader.option("startingOffsets", starting)
    return reader.load().select("topic", "partition", "offset", "timestamp", "value")


def table_glob(path: str) -> str:
    """A glob matching exactly ``path`` (a stream source needs a folder or a
    pattern, not a single file)."""
    return path[:-1] + f"[{path[-1]}]"

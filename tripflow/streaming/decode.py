"""Decode topic messages into typed trip rows.

A green trip message is decodable when its value is a JSON object whose
``lpep_pickup_datetime`` parses as ``yyyy-MM-dd HH:mm:ss``; a ride message
when ``tpep_pickup_datetime`` is a number (epoch milliseconds) of the years
1 to 9999. Other fields
that are missing, null or of the wrong type become NULL; extra fields are
ignored. Undecodable messages go to a quarantine with their coordinates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from tripflow.functions.messages import GREEN_TRIP_MESSAGE, decode_json
from tripflow.functions.timefmt import from_epoch_millis, parse_wall_time
from tripflow.sources.topic import GREEN_TRIPS, RIDES

GREEN_COLUMNS = [
    "partition", "offset", "pickup_datetime", "dropoff_datetime", "PULocationID", "DOLocationID",
    "passenger_count", "trip_distance", "tip_amount", "total_amount",
]

RIDE_COLUMNS = ["PULocationID", "DOLocationID", "trip_distance", "total_amount", "pickup_datetime"]

# Ride fields as read from the wire; the time is taken as any JSON number.
_RIDE_WIRE = StructType(
    [
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("tpep_pickup_datetime", DoubleType()),
    ]
)

# First and last millisecond of the years 1 to 9999.
_FIRST_MILLIS, _LAST_MILLIS = -62_135_596_800_000, 253_402_300_799_999

QUARANTINE_COLUMNS = ["topic", "partition", "offset", "value"]


def green_trips(messages: DataFrame) -> DataFrame:
    """All green-trips messages with their decoded fields and a ``decodable``
    flag (coordinates and the raw value kept)."""
    m = decode_json(F.col("value"), GREEN_TRIP_MESSAGE)
    return messages.where(F.col("topic") == GREEN_TRIPS).select(
        "topic", "partition", "offset", "timestamp", "value",
        parse_wall_time(m["lpep_pickup_datetime"]).alias("pickup_datetime"),
        parse_wall_time(m["lpep_dropoff_datetime"]).alias("dropoff_datetime"),
        m["PULocationID"].alias("PULocationID"),
        m["DOLocationID"].alias("DOLocationID"),
        m["passenger_count"].alias("passenger_count"),
        m["trip_distance"].alias("trip_distance"),
        m["tip_amount"].alias("tip_amount"),
        m["total_amount"].alias("total_amount"),
    ).withColumn("decodable", F.col("pickup_datetime").isNotNull())


def decoded_green_trips(messages: DataFrame) -> DataFrame:
    """Typed rows of the decodable green-trips messages."""
    return green_trips(messages).where("decodable").select(*GREEN_COLUMNS)


def rides(messages: DataFrame) -> DataFrame:
    """All ride messages with decoded fields and a ``decodable`` flag."""
    m = decode_json(F.col("value"), _RIDE_WIRE)
    # JSON readers take the text "NaN" for a number; it is in no range
    millis = m["tpep_pickup_datetime"]
    millis = F.when(~F.isnan(millis) & millis.between(_FIRST_MILLIS, _LAST_MILLIS), millis)
    return messages.where(F.col("topic") == RIDES).select(
        "topic", "partition", "offset", "timestamp", "value",
        m["PULocationID"].alias("PULocationID"),
        m["DOLocationID"].alias("DOLocationID"),
        m["trip_distance"].alias("trip_distance"),
        m["total_amount"].alias("total_amount"),
        from_epoch_millis(F.floor(millis)).alias("pickup_datetime"),
    ).withColumn("decodable", F.col("pickup_datetime").isNotNull())


def decoded_rides(messages: DataFrame) -> DataFrame:
    """Typed rows of the decodable ride messages."""
    return rides(messages).where("decodable").select(*RIDE_COLUMNS)


def quarantine(decoded: DataFrame) -> DataFrame:
    """The undecodable messages of a decoded frame, with their coordinates
    and raw bytes."""
    return decoded.where(~F.col("decodable")).select(*QUARANTINE_COLUMNS)

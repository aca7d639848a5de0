"""Codecs between trip rows and JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

# Fields of a green trip message: times as text, the rest typed.
GREEN_TRIP_MESSAGE = StructType(
    [
        StructField("lpep_pickup_datetime", StringType()),
        StructField("lpep_dropoff_datetime", StringType()),
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("passenger_count", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("tip_amount", DoubleType()),
        StructField("total_amount", DoubleType()),
    ]
)

# Fields of a ride message: the pickup time is epoch milliseconds.
RIDE_MESSAGE = StructType(
    [
        StructField("PULocationID", IntegerType()),
        StructField("DOLocationID", IntegerType()),
        StructField("trip_distance", DoubleType()),
        StructField("total_amount", DoubleType()),
        StructField("tpep_pickup_datetime", LongType()),
    ]
)


def encode_json(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One JSON object per row in a ``value`` column; NULL fields are
    written as ``null`` rather than omitted."""
    cols = columns or df.columns
    return df.select(
        F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("value")
    )


def decode_json(value: Column, schema: StructType) -> Column:
    """Parse message bytes or text as a JSON object of ``schema``. Fields not
    in the schema are ignored; a field of the wrong type becomes NULL; text
    that is not a JSON object gives a NULL struct."""
    return F.from_json(value.cast("string"), schema)


def is_json_object(value: Column) -> Column:
    """True when the text parses as one JSON object."""
    return F.from_json(value.cast("string"), "map<string,string>").isNotNull() & F.ltrim(
        value.cast("string")
    ).startswith("{")

"""Small tables built by the tests themselves."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame

YELLOW_DDL = (
    "VendorID int, tpep_pickup_datetime timestamp_ntz, tpep_dropoff_datetime timestamp_ntz, "
    "passenger_count double, trip_distance double, RatecodeID double, store_and_fwd_flag string, "
    "PULocationID int, DOLocationID int, payment_type bigint, fare_amount double, extra double, "
    "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
    "total_amount double, congestion_surcharge double, Airport_fee double, source_file string, "
    "fetched_at timestamp"
)

GREEN_DDL = (
    "VendorID int, lpep_pickup_datetime timestamp_ntz, lpep_dropoff_datetime timestamp_ntz, "
    "store_and_fwd_flag string, RatecodeID double, PULocationID int, DOLocationID int, "
    "passenger_count double, trip_distance double, fare_amount double, extra double, mta_tax double, "
    "tip_amount double, tolls_amount double, ehail_fee double, improvement_surcharge double, "
    "total_amount double, payment_type double, trip_type double, congestion_surcharge double, "
    "source_file string, fetched_at timestamp"
)

ZONES_DDL = "LocationID bigint, Borough string, Zone string, service_zone string"
PAYMENTS_DDL = "payment_type_id bigint, payment_type_name string"
TOPIC_DDL = "topic string, partition int, offset bigint, timestamp timestamp, value binary"
FEED_DDL = "run_id string, page bigint, fetched_at timestamp, body string"


def new_root() -> str:
    return tempfile.mkdtemp(prefix="tripflow-case-")


def write_table(df: DataFrame, root: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def table(spark, root: str, name: str, rows, ddl: str) -> DataFrame:
    df = spark.createDataFrame(rows, ddl)
    write_table(df, root, name)
    return df


def yellow_row(**kw):
    """A yellow trip row with neutral defaults; keyword arguments override.
    The values are made up for the tests."""
    from datetime import datetime

    base = dict(
        VendorID=1, tpep_pickup_datetime=datetime(2024, 3, 1, 10), tpep_dropoff_datetime=datetime(2024, 3, 1, 10, 20),
        passenger_count=1.0, trip_distance=2.0, RatecodeID=1.0, store_and_fwd_flag="N", PULocationID=1,
        DOLocationID=2, payment_type=1, fare_amount=10.0, extra=0.0, mta_tax=0.5, tip_amount=1.0,
        tolls_amount=0.0, improvement_surcharge=1.0, total_amount=12.5, congestion_surcharge=0.0,
        Airport_fee=0.0, source_file="yellow_tripdata_2024-03.parquet", fetched_at=datetime(2024, 4, 5),
    )
    base.update(kw)
    return tuple(base.values())


def green_row(**kw):
    """A green trip row made up for the tests; keyword arguments override."""
    from datetime import datetime

    base = dict(
        VendorID=2, lpep_pickup_datetime=datetime(2024, 3, 18, 9), lpep_dropoff_datetime=datetime(2024, 3, 18, 9, 15),
        store_and_fwd_flag="N", RatecodeID=1.0, PULocationID=1, DOLocationID=2, passenger_count=1.0,
        trip_distance=1.0, fare_amount=8.0, extra=0.0, mta_tax=0.5, tip_amount=0.0, tolls_amount=0.0,
        ehail_fee=None, improvement_surcharge=1.0, total_amount=9.5, payment_type=1.0, trip_type=1.0,
        congestion_surcharge=0.0, source_file="green_tripdata_2024-03.parquet", fetched_at=datetime(2024, 4, 5),
    )
    base.update(kw)
    return tuple(base.values())

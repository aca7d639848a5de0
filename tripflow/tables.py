"""Names and readers of the raw input tables.

Every job reads its inputs from a folder that holds one Parquet dataset per
table, named ``<table>.parquet``. The folder is always an argument; nothing
here knows where data lives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

YELLOW = "yellow_trips"
GREEN = "green_trips"
FHV = "fhv_trips"
ZONES = "taxi_zones"
PAYMENTS = "payment_types"
TOPIC = "topic_records"
FEED = "feed_pages"

# Services whose monthly files carry taxi trips, and the table of each.
TRIP_TABLES = {"yellow": YELLOW, "green": GREEN}

# The pickup and drop-off time columns of each trip layout.
PICKUP_COLUMN = {"yellow": "tpep_pickup_datetime", "green": "lpep_pickup_datetime"}
DROPOFF_COLUMN = {"yellow": "tpep_dropoff_datetime", "green": "lpep_dropoff_datetime"}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table of ``root`` as a DataFrame (lazy; pruning and
    filters applied later reach the Parquet scan)."""
    return spark.read.parquet(table_path(root, name))

"""Loads of delivered files: gzipped monthly CSVs, the zone lookup as CSV,
and raw deliveries kept as they come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.functions.hashing import row_hash
from tripflow.functions.money import exact_sum
from tripflow.operators.joins import join_pickup_zone
from tripflow.plans.loads import earliest_month_rows, merge_month, read_merge_target
from tripflow.sinks.writers import append_load, create_table_as
from tripflow.sources.files import external_csv_table, scan_csv_typed
from tripflow.tables import YELLOW, read_table
from tripflow.workspace import new_run_dir, new_table_name

# Columns of a green monthly CSV file, in file order, and their types.
_GREEN_TYPES = {
    "VendorID": "string", "lpep_pickup_datetime": "timestamp_ntz", "lpep_dropoff_datetime": "timestamp_ntz", "store_and_fwd_flag": "string",
    "RatecodeID": "string", "PULocationID": "string", "DOLocationID": "string", "passenger_count": "long",
    **dict.fromkeys(["trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount"], "decimal(38,9)"),
    "payment_type": "long", "trip_type": "string", "congestion_surcharge": "decimal(38,9)",
}
GREEN_CSV_SCHEMA = StructType()
for _name, _type in _GREEN_TYPES.items():
    GREEN_CSV_SCHEMA.add(_name, _type)
GREEN_HASH_FIELDS = ["VendorID", "lpep_pickup_datetime", "lpep_dropoff_datetime", "PULocationID", "DOLocationID"]
ZONE_TYPES = {"LocationID": "bigint", "Borough": "string", "Zone": "string", "service_zone": "string"}


def load_green_months(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Merge all gzipped monthly CSVs of green trips in ``folder`` into the
    trip table at ``target`` and return the table.

    The files are read together. Each row gets ``unique_row_id``, a hash of its
    vendor, times and zones, and the ``filename`` it came from; the table keeps
    the earliest month's rows of each id, as if months had been merged in
    order, and a second load inserts nothing. One task reads a file, and the
    shuffle by id spreads its rows.
    """
    rows = external_csv_table(spark, new_table_name("green_csv_ext"), folder, GREEN_CSV_SCHEMA, file_name="filename")
    hashed = rows.select(
        row_hash(GREEN_HASH_FIELDS).alias("unique_row_id"), F.regexp_replace("filename", r"\.gz$", "").alias("filename"), *GREEN_CSV_SCHEMA.fieldNames())
    merge_month(earliest_month_rows(hashed), target, "lpep_pickup_datetime")
    return read_merge_target(spark, target)


def load_zone_csv(spark: SparkSession, path: str, table: str = "zones") -> DataFrame:
    """Load the zone lookup from a header CSV into ``table``, in place of what
    it held, and return the table. Columns are found by name."""
    return create_table_as(scan_csv_typed(spark, path, ZONE_TYPES), table, path=new_run_dir(spark, table))


def airport_fees(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Trips and airport fees of yellow ``trips`` per service zone of their
    pickup, with all columns of ``zones`` as text. Trips are counted per
    location first, so the join and its hot zones are small."""
    per_location = trips.groupBy("PULocationID").agg(
        F.count("*").alias("trips"), F.count_if(F.col("Airport_fee") != 0).alias("fee_trips"),
        F.count_if(F.col("Airport_fee").isNull()).alias("null_fee_trips"), exact_sum("Airport_fee").alias("total_fees"))
    named = join_pickup_zone(per_location, zones, columns=["service_zone"])
    return named.groupBy(F.col("pickup_service_zone").alias("service_zone")).agg(
        *[F.sum(c).alias(c) for c in ("trips", "fee_trips", "null_fee_trips")], exact_sum("total_fees").alias("total_fees"))


def append_raw_deliveries(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Job: append every delivery of yellow trips (a file as fetched at one
    time) to the raw table at ``target``, a new one by default, in the order
    they were fetched, and return the load log.

    Repeated rows and trips delivered again stay. The log has each delivery's
    rows and the rows of the table right after it. A delivery's filter reaches
    the scan, which skips the others' row groups.
    """
    target = target or new_run_dir(spark, "raw_yellow")
    trips = read_table(spark, root, YELLOW)
    log = trips.groupBy("source_file", "fetched_at").agg(F.count("*").alias("rows_appended"))
    before = 0
    rows = []
    for delivery in log.orderBy("fetched_at", "source_file").collect():
        own = (F.col("source_file") == delivery["source_file"]) & (F.col("fetched_at") == delivery["fetched_at"])
        append_load(trips.where(own), target)
        if not rows:
            before = spark.read.parquet(target).count() - delivery["rows_appended"]
        before += delivery["rows_appended"]
        rows.append((delivery["source_file"], delivery["fetched_at"], delivery["rows_appended"], before))
    return spark.createDataFrame(rows, "source_file string, fetched_at timestamp, rows_appended bigint, table_rows bigint")


# Reference SQL (DuckDB) over the raw tables.
APPEND_RAW_DELIVERIES_SQL = """
SELECT source_file, fetched_at, count(*) AS rows_appended,
       CAST(sum(count(*)) OVER (ORDER BY fetched_at, source_file) AS BIGINT) AS table_rows
FROM yellow_trips GROUP BY source_file, fetched_at
"""

"""Staging: deduplicate canonical trips of a run interval, drop unusable
rows, and add a trip id, the duration and the payment name."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.functions.hashing import timestamp_text, trip_id, trip_id_skip_nulls
from tripflow.functions.money import MONEY
from tripflow.functions.timefmt import elapsed_minutes, minute_boundaries
from tripflow.operators.checks import (
    check_distinct_rows,
    check_non_negative,
    check_not_null,
    enforce,
    run_checks,
)
from tripflow.operators.joins import left_join_payment
from tripflow.operators.projections import filter_half_open
from tripflow.operators.ranking import dedup_latest
from tripflow.plans.ingest import canonical_trips, ingest_months
from tripflow.sinks.incremental import replace_time_interval
from tripflow.tables import PAYMENTS, read_table
from tripflow.workspace import new_run_dir

DEFAULT_START = datetime(2024, 1, 1)
DEFAULT_END = datetime(2024, 7, 1)

# The deduplication key of a trip (NULLs equal).
TRIP_KEY = ["vendor_id", "pickup_datetime", "pickup_location_id"]

STAGED_COLUMNS = [
    "trip_id", "vendor_id", "pickup_datetime", "dropoff_datetime", "duration_minutes",
    "passenger_count", "trip_distance", "rate_code_id", "store_and_fwd_flag",
    "pickup_location_id", "dropoff_location_id", "payment_type", "fare_amount", "extra",
    "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "total_amount",
    "taxi_type", "payment_type_description",
]

DAY_PARTITION = "pickup_date"

# Columns that settle the choice between copies equal in everything the
# rules order by, so reruns always keep the same copy.
TIE_BREAKERS = [
    "payment_type", "dropoff_location_id", "fare_amount", "tip_amount", "trip_distance",
    "passenger_count", "rate_code_id", "extra", "mta_tax", "tolls_amount",
    "improvement_surcharge", "ehail_fee", "store_and_fwd_flag",
]


def newest_copy_order() -> list:
    """Newest load first; then the larger total, the later drop-off, yellow
    before green; then fixed tie-breakers."""
    return [
        F.col("extracted_at").desc_nulls_last(),
        F.col("total_amount").desc_nulls_last(),
        F.col("dropoff_datetime").desc_nulls_last(),
        F.when(F.col("taxi_type") == "yellow", 0).otherwise(1).asc(),
        *[F.col(c).desc_nulls_last() for c in TIE_BREAKERS],
    ]


def by_pickup_time(trips: DataFrame) -> DataFrame:
    """``trips`` dealt out by ranges of their key, the pickup time first. All
    copies of a trip meet in one task, and each task holds few days, so staged
    trips can be written where they are."""
    return trips.repartitionByRange("pickup_datetime", *[k for k in TRIP_KEY if k != "pickup_datetime"])


def stage(trips: DataFrame, payments: DataFrame, start=DEFAULT_START, end=DEFAULT_END,
          alternative: bool = False) -> DataFrame:
    """Staged rows of ``[start, end)``.

    Keeps the newest copy per trip key, then drops it if the vendor is NULL
    or the total negative (an older copy does not take its place). The
    alternative form hashes four fields skipping NULLs, counts minute
    boundaries crossed and keeps the total as a double.
    """
    in_range = filter_half_open(trips, "pickup_datetime", start, end)
    newest = dedup_latest(in_range, TRIP_KEY, newest_copy_order())
    usable = newest.where(F.col("vendor_id").isNotNull() & ~F.coalesce(F.col("total_amount") < 0, F.lit(False)))
    if alternative:
        tid = trip_id_skip_nulls(["vendor_id", timestamp_text("pickup_datetime"),
                                  "pickup_location_id", "dropoff_location_id"])
        duration = minute_boundaries("pickup_datetime", "dropoff_datetime")
        total = F.col("total_amount")
    else:
        tid = trip_id(["vendor_id", timestamp_text("pickup_datetime"), "pickup_location_id"])
        duration = elapsed_minutes("pickup_datetime", "dropoff_datetime")
        total = F.col("total_amount").cast(MONEY)
    staged = usable.withColumns(
        {"trip_id": tid, "duration_minutes": duration.cast("bigint"), "total_amount": total}
    )
    return left_join_payment(staged, payments).select(*STAGED_COLUMNS)


def staged_trips(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END,
                 alternative: bool = False) -> DataFrame:
    """Staged rows computed straight from the raw monthly files (one plan,
    nothing written): the input of the reports and analyses."""
    return stage(canonical_trips(spark, root), read_table(spark, root, PAYMENTS), start, end, alternative)


def staging_checks(spark: SparkSession, table: DataFrame) -> DataFrame:
    """The staging checks: trip id present, total not negative, no repeated trip id."""
    return run_checks(
        spark,
        table,
        [check_not_null("trip_id"), check_non_negative("total_amount"), check_distinct_rows("trip_id")],
        layer="staging",
    )


def load_staging(staged: DataFrame, target_path: str, start, end) -> StructType:
    """Replace the days of ``[start, end)`` in the staging table with trips
    staged :func:`by_pickup_time`; returns the stored schema."""
    rows = staged.withColumn(DAY_PARTITION, F.to_date("pickup_datetime"))
    replace_time_interval(rows, target_path, DAY_PARTITION, start, end, "pickup_datetime", gathered=True)
    return rows.schema


def read_staging(spark: SparkSession, target_path: str, schema: StructType | None = None) -> DataFrame:
    """The staging table at ``target_path`` in staged column order."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(target_path).select(*STAGED_COLUMNS)


def stage_trips(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Job: ingest all months, stage ``[start, end)`` into a staging table
    partitioned by pickup date, run the staging checks and return the
    table."""
    base = new_run_dir(spark, "stage")
    ingestion = ingest_months(spark, root, f"{base}/ingestion")
    staged = stage(by_pickup_time(ingestion), read_table(spark, root, PAYMENTS), start, end)
    schema = load_staging(staged, f"{base}/staging", start, end)
    table = read_staging(spark, f"{base}/staging", schema)
    enforce(staging_checks(spark, table))
    return table


def stage_trips_alt(spark: SparkSession, root: str, start=DEFAULT_START, end=DEFAULT_END) -> DataFrame:
    """Job: the alternative staging of ``[start, end)`` (four-field trip id
    skipping NULLs, minute boundaries crossed, total as a double)."""
    return staged_trips(spark, root, start, end, alternative=True)

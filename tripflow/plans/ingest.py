"""Ingestion: conform yellow and green monthly records into one canonical
trip table, loaded month by month and idempotently."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.functions.timefmt import format_timestamp
from tripflow.operators.checks import check_not_null, enforce, run_checks
from tripflow.operators.projections import cast_whole_numbers, keep_schema_columns, normalize_names
from tripflow.operators.setops import union_services
from tripflow.sinks.incremental import delete_insert
from tripflow.sources.monthly import months_between_labels, scan_monthly_files
from tripflow.workspace import new_run_dir

# Canonical trip columns, in order.
CANONICAL_COLUMNS = [
    "vendor_id", "rate_code_id", "pickup_location_id", "dropoff_location_id",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "taxi_type", "extracted_at",
]

# Columns stored as whole numbers: cast to bigint where every value is whole.
WHOLE_NUMBER_COLUMNS = {
    "vendor_id": "bigint", "rate_code_id": "bigint", "pickup_location_id": "bigint",
    "dropoff_location_id": "bigint", "passenger_count": "bigint", "payment_type": "bigint",
}

MONTH_PARTITION = "pickup_month"
DEFAULT_SERVICES = ("yellow", "green")
DEFAULT_MONTHS = ("2024-01", "2024-06")


def conform(raw: DataFrame, service: str) -> DataFrame:
    """One service's raw rows in canonical names and types: names
    lower-cased and mapped, whole-number doubles made bigint, only canonical
    columns kept, plus the service and the load time."""
    df = normalize_names(raw)
    df = cast_whole_numbers(df, list(WHOLE_NUMBER_COLUMNS))
    df = df.withColumn("taxi_type", F.lit(service)).withColumn("extracted_at", F.col("fetched_at"))
    return keep_schema_columns(df, CANONICAL_COLUMNS)


def canonical_trips(spark: SparkSession, root: str, services: Sequence[str] = DEFAULT_SERVICES,
                    months: Sequence[str] | None = None,
                    pick: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Canonical rows of the chosen services and months (all months if none
    are given), repeats kept. ``pick`` chooses among the delivered rows, by
    their file or the time it was fetched."""
    pick = pick or (lambda delivered: delivered)
    frames = [conform(pick(scan_monthly_files(spark, root, s, months)), s) for s in services]
    u = union_services(frames)
    return u.select(*[F.col(c) if c in u.columns else F.lit(None).cast("double").alias(c)
                      for c in CANONICAL_COLUMNS])


def ingestion_checks(spark: SparkSession, table: DataFrame) -> DataFrame:
    """The ingestion check: pickup time present."""
    return run_checks(spark, table, [check_not_null("pickup_datetime")], layer="ingestion")


def load_ingestion(batch: DataFrame, target_path: str) -> StructType:
    """Delete-and-insert by pickup month: the target's months that occur in
    the batch are replaced by the batch's rows. Trips have few pickup months,
    so tasks write them where they read them. Returns the stored schema."""
    rows = batch.withColumn(MONTH_PARTITION, format_timestamp("pickup_datetime", "yyyy-MM"))
    delete_insert(rows, target_path, [MONTH_PARTITION], gathered=True)
    return rows.schema


def read_ingestion(spark: SparkSession, target_path: str, schema: StructType | None = None) -> DataFrame:
    """The ingestion table at ``target_path`` in canonical column order."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(target_path).drop(MONTH_PARTITION).select(*CANONICAL_COLUMNS)


def ingest_months(spark: SparkSession, root: str, target_path: str,
                  services: Sequence[str] = DEFAULT_SERVICES,
                  months: Sequence[str] | None = None, check: bool = True) -> DataFrame:
    """Load the chosen months into the ingestion table at ``target_path`` and
    run its check; returns the table."""
    schema = load_ingestion(canonical_trips(spark, root, services, months), target_path)
    table = read_ingestion(spark, target_path, schema)
    if check:
        enforce(ingestion_checks(spark, table))
    return table


def ingest_trips(spark: SparkSession, root: str, first_month: str = DEFAULT_MONTHS[0],
                 last_month: str = DEFAULT_MONTHS[1]) -> DataFrame:
    """Job: conform yellow and green months ``first_month..last_month`` into a
    fresh canonical table (partitioned by pickup month) and return it."""
    target = new_run_dir(spark, "ingestion")
    return ingest_months(spark, root, target, DEFAULT_SERVICES,
                         months_between_labels(first_month, last_month))

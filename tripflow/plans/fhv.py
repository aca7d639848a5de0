"""For-hire trips: staging view and summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.timefmt import elapsed_seconds, month_start, parse_int_strict, parse_wall_time_strict
from tripflow.operators.aggregates import group_quantiles
from tripflow.operators.checks import check_not_null, enforce, run_checks
from tripflow.operators.joins import join_both_zones
from tripflow.sinks.writers import register_view
from tripflow.tables import FHV, ZONES, read_table
from tripflow.workspace import new_table_name


def stage_fhv_frame(raw: DataFrame) -> DataFrame:
    """Rows with a dispatching base, times parsed as
    ``yyyy-MM-dd HH:mm:ss`` wall times and zone ids as integers. A value that
    does not parse fails the job; NULL stays NULL."""
    return raw.where(F.col("dispatching_base_num").isNotNull()).select(
        F.col("dispatching_base_num"),
        parse_wall_time_strict("pickup_datetime", "pickup_datetime").alias("pickup_datetime"),
        parse_wall_time_strict("dropoff_datetime", "dropoff_datetime").alias("dropoff_datetime"),
        parse_int_strict("PUlocationID", "PUlocationID").alias("pickup_location_id"),
        parse_int_strict("DOlocationID", "DOlocationID").alias("dropoff_location_id"),
    )


def fhv_checks(spark: SparkSession, staged: DataFrame) -> DataFrame:
    """The for-hire staging checks: base and pickup time present."""
    return run_checks(spark, staged, [check_not_null("dispatching_base_num"), check_not_null("pickup_datetime")],
                      layer="fhv_staging")


def stage_fhv(spark: SparkSession, root: str) -> DataFrame:
    """Job: expose the staged for-hire trips as a view (nothing stored) after
    its not-NULL checks pass."""
    staged = stage_fhv_frame(read_table(spark, root, FHV))
    enforce(fhv_checks(spark, staged))
    return register_view(staged, new_table_name("fhv_staged"))


def fhv_base_monthly_trips(spark: SparkSession, root: str) -> DataFrame:
    """Trips, and those with a pickup zone, per dispatching base and pickup
    month."""
    staged = stage_fhv_frame(read_table(spark, root, FHV))
    return staged.groupBy(
        "dispatching_base_num", F.trunc(F.to_date("pickup_datetime"), "month").alias("pickup_month")
    ).agg(F.count(F.lit(1)).alias("trips"), F.count("pickup_location_id").alias("with_pickup_zone"))


def fhv_missing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Per for-hire monthly file: rows and rows missing the base, pickup
    zone, drop-off zone or drop-off time (empty text is not missing)."""
    return read_table(spark, root, FHV).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("dispatching_base_num").isNull()).alias("null_base"),
        F.count_if(F.col("PUlocationID").isNull()).alias("null_pickup_zone"),
        F.count_if(F.col("DOlocationID").isNull()).alias("null_dropoff_zone"),
        F.count_if(F.col("dropoff_datetime").isNull()).alias("null_dropoff_time"),
    )


def fhv_borough_travel_times(spark: SparkSession, root: str) -> DataFrame:
    """Trips and the median and 90th-percentile travel time in seconds per
    pickup borough, drop-off borough (NULL where unknown) and pickup month.
    Trips without either time, or that end before they begin, are left out."""
    trips = stage_fhv_frame(read_table(spark, root, FHV)).where("dropoff_datetime >= pickup_datetime")
    named = join_both_zones(trips, read_table(spark, root, ZONES), "pickup_location_id", "dropoff_location_id", "left", ["Borough"])
    timed = named.select("pickup_borough", "dropoff_borough", month_start("pickup_datetime").alias("pickup_month"),
                         elapsed_seconds("pickup_datetime", "dropoff_datetime").alias("seconds"))
    return group_quantiles(timed, ["pickup_borough", "dropoff_borough", "pickup_month"], "seconds",
                           {"median_seconds": 50, "p90_seconds": 90}, rows="trips")


STAGE_FHV_SQL = """
SELECT dispatching_base_num, CAST(pickup_datetime AS TIMESTAMP) AS pickup_datetime,
       CAST(dropoff_datetime AS TIMESTAMP) AS dropoff_datetime,
       CAST(PUlocationID AS INTEGER) AS pickup_location_id, CAST(DOlocationID AS INTEGER) AS dropoff_location_id
FROM fhv_trips WHERE dispatching_base_num IS NOT NULL
"""

FHV_BASE_MONTHLY_TRIPS_SQL = f"""
SELECT dispatching_base_num, CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
       count(*) AS trips, count(pickup_location_id) AS with_pickup_zone
FROM ({STAGE_FHV_SQL}) s GROUP BY ALL
"""

FHV_MISSING_FIELDS_SQL = """
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE dispatching_base_num IS NULL) AS null_base,
       count(*) FILTER (WHERE PUlocationID IS NULL) AS null_pickup_zone,
       count(*) FILTER (WHERE DOlocationID IS NULL) AS null_dropoff_zone,
       count(*) FILTER (WHERE dropoff_datetime IS NULL) AS null_dropoff_time
FROM fhv_trips GROUP BY source_file
"""

FHV_BOROUGH_TRAVEL_TIMES_SQL = f"""
SELECT pickup_borough, dropoff_borough, pickup_month, count(*) AS trips,
       min(seconds) FILTER (WHERE 2 * place >= size) AS median_seconds,
       min(seconds) FILTER (WHERE 10 * place >= 9 * size) AS p90_seconds
FROM (
  SELECT *, row_number() OVER (PARTITION BY pickup_borough, dropoff_borough, pickup_month ORDER BY seconds) AS place,
         count(*) OVER (PARTITION BY pickup_borough, dropoff_borough, pickup_month) AS size
  FROM (
    SELECT p.Borough AS pickup_borough, d.Borough AS dropoff_borough,
           CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
           date_diff('second', pickup_datetime, dropoff_datetime) AS seconds
    FROM ({STAGE_FHV_SQL}) s
    LEFT JOIN taxi_zones p ON p.LocationID = pickup_location_id
    LEFT JOIN taxi_zones d ON d.LocationID = dropoff_location_id
    WHERE dropoff_datetime >= pickup_datetime
  ) t
) r GROUP BY ALL
"""

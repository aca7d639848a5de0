"""Profiles of the raw monthly files: volumes, off-month pickups,
re-deliveries, repeated trip keys and the declared checks of every layer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.timefmt import MONTH_LABEL, format_timestamp, parse_wall_time
from tripflow.operators.checks import check_not_null, check_unique, run_checks
from tripflow.plans.fhv import fhv_checks, stage_fhv_frame
from tripflow.plans.ingest import canonical_trips, ingestion_checks
from tripflow.plans.reports import daily_report, report_checks
from tripflow.plans.reference_sql import CANONICAL_TRIPS_SQL, STAGED_TRIPS_SQL
from tripflow.plans.staging import TRIP_KEY, stage, staging_checks
from tripflow.sources.monthly import file_month
from tripflow.tables import DROPOFF_COLUMN, FHV, PAYMENTS, PICKUP_COLUMN, TRIP_TABLES, read_table


def _trip_files(spark: SparkSession, root: str, columns) -> DataFrame:
    """Yellow and green rows with a ``service`` column and common names
    ``pickup``/``dropoff`` for the two layouts' times."""
    frames = []
    for service, table in TRIP_TABLES.items():
        df = read_table(spark, root, table)
        frames.append(
            df.select(
                F.lit(service).alias("service"),
                F.col(PICKUP_COLUMN[service]).alias("pickup"),
                F.col(DROPOFF_COLUMN[service]).alias("dropoff"),
                *columns,
            )
        )
    return frames[0].unionByName(frames[1])


def monthly_service_volumes(spark: SparkSession, root: str) -> DataFrame:
    """Raw records per service and pickup month (``yyyy-MM``; NULL when the
    time is missing or unparseable) across yellow, green and for-hire files."""
    taxis = _trip_files(spark, root, []).select("service", format_timestamp("pickup", MONTH_LABEL).alias("pickup_month"))
    fhv = read_table(spark, root, FHV).select(
        F.lit("fhv").alias("service"),
        format_timestamp(parse_wall_time("pickup_datetime"), MONTH_LABEL).alias("pickup_month"),
    )
    return taxis.unionByName(fhv).groupBy("service", "pickup_month").agg(F.count(F.lit(1)).alias("trips"))


def off_month_trips(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly file: rows, rows whose pickup is outside the file's month,
    and the pickup range."""
    df = _trip_files(spark, root, ["source_file"]).withColumn("file_month", file_month("source_file"))
    return df.groupBy("service", "source_file", "file_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(format_timestamp("pickup", MONTH_LABEL) != F.col("file_month")).alias("off_month_rows"),
        F.min("pickup").alias("earliest_pickup"),
        F.max("pickup").alias("latest_pickup"),
    )


_TRIP_FIELDS = ["VendorID", "pickup", "dropoff", "PULocationID", "DOLocationID", "total_amount"]


def redelivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Per monthly file: rows of the first fetch, rows of later fetches, and
    later rows with no first-fetch row of equal vendor, times, locations and
    total (NULL equal to NULL).

    Two aggregates and no self-join: rows are grouped by file and trip
    identity (NULLs group together), each group noting whether the first
    fetch holds it and how many later copies it has; the files then sum the
    later copies of groups the first fetch lacks.
    """
    df = _trip_files(spark, root, ["source_file", "fetched_at", "VendorID", "PULocationID", "DOLocationID",
                                   "total_amount"])
    first = df.groupBy("service", "source_file").agg(F.min("fetched_at").alias("_first"))
    # one row a file: sent to every task, as files are too few to deal the trips out by
    tagged = df.join(F.broadcast(first), ["service", "source_file"]).withColumn("_is_first", F.col("fetched_at") == F.col("_first"))
    per_trip = tagged.groupBy("service", "source_file", *_TRIP_FIELDS).agg(
        F.count_if("_is_first").alias("_firsts"), F.count_if(~F.col("_is_first")).alias("_laters"))
    return per_trip.groupBy("service", "source_file").agg(
        F.sum("_firsts").cast("bigint").alias("first_fetch_rows"),
        F.sum("_laters").cast("bigint").alias("later_rows"),
        F.coalesce(F.sum(F.when(F.col("_firsts") == 0, F.col("_laters"))), F.lit(0)).cast("bigint").alias("changed_rows"),
    )


def duplicate_trip_keys(spark: SparkSession, root: str) -> DataFrame:
    """Per service, before deduplication: rows, distinct trip keys, keys
    held by more than one row, and rows holding such keys. Two aggregates,
    both partially merged before their shuffle."""
    per_key = canonical_trips(spark, root).groupBy("taxi_type", *TRIP_KEY).agg(F.count(F.lit(1)).alias("n"))
    return per_key.groupBy("taxi_type").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("bigint").alias("rows_in_repeated_keys"),
    )


def approx_distinct_trip_keys(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Per monthly file: rows and an estimate (HyperLogLog++, relative error
    ``rsd``) of distinct (vendor, pickup time, pickup location) keys, NULL
    equal to NULL."""
    df = _trip_files(spark, root, ["source_file", "VendorID", "PULocationID"])
    key = F.struct("VendorID", "pickup", "PULocationID")
    return df.groupBy("service", "source_file").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(key, rsd).alias("approx_distinct_keys")
    )


def trip_table_checks(spark: SparkSession, root: str) -> DataFrame:
    """The declared checks of every layer, reported (not enforced): one row
    per layer, check and column."""
    payments = read_table(spark, root, PAYMENTS)
    canonical = canonical_trips(spark, root)
    staged = stage(canonical, payments)
    parts = [
        ingestion_checks(spark, canonical),
        run_checks(spark, payments, [check_not_null("payment_type_id"), check_unique("payment_type_id"),
                                     check_not_null("payment_type_name")], layer="payment_lookup"),
        staging_checks(spark, staged),
        report_checks(spark, daily_report(staged)),
        fhv_checks(spark, stage_fhv_frame(read_table(spark, root, FHV))),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DUPLICATE_TRIP_KEYS_SQL = f"""
SELECT taxi_type, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_keys,
       count(*) FILTER (WHERE n > 1) AS repeated_keys,
       CAST(coalesce(sum(n) FILTER (WHERE n > 1), 0) AS BIGINT) AS rows_in_repeated_keys
FROM (SELECT taxi_type, vendor_id, pickup_datetime, pickup_location_id, count(*) AS n
      FROM ({CANONICAL_TRIPS_SQL}) c GROUP BY ALL) k
GROUP BY taxi_type
"""

TRIP_TABLE_CHECKS_SQL = f"""
WITH c AS ({CANONICAL_TRIPS_SQL}), s AS ({STAGED_TRIPS_SQL}),
r AS (SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, payment_type, payment_type_description,
             count(trip_id) AS total_trips, sum(total_amount) AS total_revenue FROM s GROUP BY ALL),
f AS (SELECT dispatching_base_num, pickup_datetime FROM fhv_trips WHERE dispatching_base_num IS NOT NULL)
SELECT 'ingestion' AS layer, 'not_null' AS "check", 'pickup_datetime' AS "column",
       count(*) FILTER (WHERE pickup_datetime IS NULL) AS violations FROM c
UNION ALL SELECT 'payment_lookup', 'not_null', 'payment_type_id', count(*) FILTER (WHERE payment_type_id IS NULL) FROM payment_types
UNION ALL SELECT 'payment_lookup', 'unique', 'payment_type_id',
       (SELECT count(*) FROM (SELECT payment_type_id FROM payment_types WHERE payment_type_id IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1) d)
UNION ALL SELECT 'payment_lookup', 'not_null', 'payment_type_name', count(*) FILTER (WHERE payment_type_name IS NULL) FROM payment_types
UNION ALL SELECT 'staging', 'not_null', 'trip_id', count(*) FILTER (WHERE trip_id IS NULL) FROM s
UNION ALL SELECT 'staging', 'non_negative', 'total_amount', count(*) FILTER (WHERE total_amount < 0) FROM s
UNION ALL SELECT 'staging', 'distinct_trips', 'trip_id', count(*) - count(DISTINCT trip_id) FROM s
UNION ALL SELECT 'report', 'non_negative', 'total_trips', count(*) FILTER (WHERE total_trips < 0) FROM r
UNION ALL SELECT 'report', 'non_negative', 'total_revenue', count(*) FILTER (WHERE total_revenue < 0) FROM r
UNION ALL SELECT 'fhv_staging', 'not_null', 'dispatching_base_num', count(*) FILTER (WHERE dispatching_base_num IS NULL) FROM f
UNION ALL SELECT 'fhv_staging', 'not_null', 'pickup_datetime', count(*) FILTER (WHERE pickup_datetime IS NULL) FROM f
"""

TRIP_TABLE_CHECKS_RESULT_SQL = f"""
SELECT layer, "check", "column", CAST(violations AS BIGINT) AS violations, violations = 0 AS passed
FROM ({TRIP_TABLE_CHECKS_SQL}) t
"""

MONTHLY_SERVICE_VOLUMES_SQL = """
SELECT service, pickup_month, count(*) AS trips FROM (
  SELECT 'yellow' AS service, strftime(tpep_pickup_datetime, '%Y-%m') AS pickup_month FROM yellow_trips
  UNION ALL SELECT 'green', strftime(lpep_pickup_datetime, '%Y-%m') FROM green_trips
  UNION ALL SELECT 'fhv', strftime(try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '%Y-%m') FROM fhv_trips
) t GROUP BY ALL
"""

_TRIPS_UNION_SQL = """
SELECT 'yellow' AS service, source_file, fetched_at, VendorID, tpep_pickup_datetime AS pickup,
       tpep_dropoff_datetime AS dropoff, PULocationID, DOLocationID, total_amount FROM yellow_trips
UNION ALL
SELECT 'green', source_file, fetched_at, VendorID, lpep_pickup_datetime, lpep_dropoff_datetime,
       PULocationID, DOLocationID, total_amount FROM green_trips
"""

OFF_MONTH_TRIPS_SQL = f"""
SELECT service, source_file, regexp_extract(source_file, '_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1) AS file_month,
       count(*) AS rows,
       count(*) FILTER (WHERE strftime(pickup, '%Y-%m') <> regexp_extract(source_file, '_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1)) AS off_month_rows,
       min(pickup) AS earliest_pickup, max(pickup) AS latest_pickup
FROM ({_TRIPS_UNION_SQL}) t GROUP BY service, source_file
"""

REDELIVERY_CHANGES_SQL = f"""
WITH t AS ({_TRIPS_UNION_SQL}),
f AS (SELECT service, source_file, min(fetched_at) AS first FROM t GROUP BY ALL),
x AS (SELECT t.*, t.fetched_at = f.first AS is_first FROM t JOIN f USING (service, source_file))
SELECT service, source_file, count(*) FILTER (WHERE is_first) AS first_fetch_rows,
       count(*) FILTER (WHERE NOT is_first) AS later_rows,
       count(*) FILTER (WHERE NOT is_first AND NOT EXISTS (
           SELECT 1 FROM x o WHERE o.is_first AND o.service = x.service AND o.source_file = x.source_file
             AND o.VendorID IS NOT DISTINCT FROM x.VendorID AND o.pickup IS NOT DISTINCT FROM x.pickup
             AND o.dropoff IS NOT DISTINCT FROM x.dropoff AND o.PULocationID IS NOT DISTINCT FROM x.PULocationID
             AND o.DOLocationID IS NOT DISTINCT FROM x.DOLocationID
             AND o.total_amount IS NOT DISTINCT FROM x.total_amount)) AS changed_rows
FROM x GROUP BY service, source_file
"""

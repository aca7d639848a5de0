"""Jobs over the records of the paged feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.money import exact_sum_double
from tripflow.functions.timefmt import parse_wall_time
from tripflow.operators.aggregates import conditional_share
from tripflow.sinks.versioned import VersionedTable
from tripflow.sources.feed import scan_paged_json
from tripflow.tables import FEED, read_table
from tripflow.workspace import new_run_dir


def feed_records(spark: SparkSession, root: str) -> DataFrame:
    """Records of every run's kept pages (lazy)."""
    return scan_paged_json(read_table(spark, root, FEED))


def feed_records_load(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Job: load the feed records into the table at ``target``, a new one by
    default, in place of what it held, and return the table."""
    table = VersionedTable(target or new_run_dir(spark, "feed_records"))
    table.replace(feed_records(spark, root))
    return table.read(spark)


def feed_total_tips(spark: SparkSession, root: str) -> DataFrame:
    """Sum of the feed records' tips (NULL ignored), summed exactly."""
    return feed_records(spark, root).agg(exact_sum_double("tip_amt").alias("total_tips"))


def feed_credit_share(spark: SparkSession, root: str, spelling: str = "Credit") -> DataFrame:
    """Share of records whose payment type is exactly ``spelling`` (case
    and blanks matter; NULL counts as not)."""
    return conditional_share(feed_records(spark, root), F.col("payment_type") == spelling, "credit_share")


def feed_time_span(spark: SparkSession, root: str) -> DataFrame:
    """Earliest pickup date and latest drop-off date of the records."""
    r = feed_records(spark, root)
    return r.agg(
        F.min(F.to_date(parse_wall_time("trip_pickup_date_time"))).alias("first_date"),
        F.max(F.to_date(parse_wall_time("trip_dropoff_date_time"))).alias("last_date"),
    )


_FIELDS = [
    ("vendor_name", "vendor_name", "VARCHAR"), ("Trip_Pickup_DateTime", "trip_pickup_date_time", "VARCHAR"),
    ("Trip_Dropoff_DateTime", "trip_dropoff_date_time", "VARCHAR"), ("Passenger_Count", "passenger_count", "BIGINT"),
    ("Trip_Distance", "trip_distance", "DOUBLE"), ("Start_Lon", "start_lon", "DOUBLE"),
    ("Start_Lat", "start_lat", "DOUBLE"), ("Rate_Code", "rate_code", "VARCHAR"),
    ("store_and_forward", "store_and_forward", "VARCHAR"), ("End_Lon", "end_lon", "DOUBLE"),
    ("End_Lat", "end_lat", "DOUBLE"), ("Payment_Type", "payment_type", "VARCHAR"),
    ("Fare_Amt", "fare_amt", "DOUBLE"), ("surcharge", "surcharge", "DOUBLE"), ("mta_tax", "mta_tax", "DOUBLE"),
    ("Tip_Amt", "tip_amt", "DOUBLE"), ("Tolls_Amt", "tolls_amt", "DOUBLE"), ("Total_Amt", "total_amt", "DOUBLE"),
]

_FIELD_SQL = ",\n       ".join(
    (f"r ->> '{src}' AS {dst}" if typ == "VARCHAR" else f"CAST(r ->> '{src}' AS {typ}) AS {dst}")
    for src, dst, typ in _FIELDS
)

# Reference SQL (DuckDB): kept pages of every run, exploded into records.
FEED_RECORDS_LOAD_SQL = f"""
WITH p AS (SELECT run_id, page, arg_min(body, fetched_at) AS body FROM feed_pages GROUP BY run_id, page),
j AS (SELECT run_id, page,
             CASE WHEN ltrim(body) LIKE '[%' THEN CAST(body AS JSON)
                  WHEN ltrim(body) LIKE '{{%' THEN CAST(body AS JSON) -> '$.data' END AS recs
      FROM p),
stop AS (SELECT run_id, min(page) AS s FROM j WHERE json_array_length(recs) = 0 GROUP BY run_id),
gap AS (SELECT a.run_id, min(a.page + 1) AS g
        FROM (SELECT run_id, page FROM j UNION ALL SELECT DISTINCT run_id, 0 FROM j) a
        LEFT JOIN j b ON a.run_id = b.run_id AND b.page = a.page + 1
        WHERE b.page IS NULL GROUP BY a.run_id),
kept AS (SELECT j.* FROM j JOIN gap USING (run_id) LEFT JOIN stop USING (run_id)
         WHERE j.page < least(gap.g, coalesce(stop.s, gap.g))),
recs AS (SELECT run_id, page, unnest(range(CAST(json_array_length(recs) AS BIGINT))) AS position, recs FROM kept)
SELECT run_id, page, CAST(position AS INTEGER) AS position,
       {_FIELD_SQL}
FROM (SELECT run_id, page, position, recs -> ('$[' || position || ']') AS r FROM recs) x
"""

FEED_TOTAL_TIPS_SQL = f"""
SELECT CAST(sum(CAST(tip_amt AS DECIMAL(38, 9))) AS DOUBLE) AS total_tips FROM ({FEED_RECORDS_LOAD_SQL}) f
"""

FEED_CREDIT_SHARE_SQL = f"""
SELECT CAST(count(*) FILTER (WHERE payment_type = 'Credit') AS DOUBLE) / CAST(count(*) AS DOUBLE) AS credit_share
FROM ({FEED_RECORDS_LOAD_SQL}) f
"""

FEED_TIME_SPAN_SQL = f"""
SELECT min(CAST(try_strptime(trip_pickup_date_time, '%Y-%m-%d %H:%M:%S') AS DATE)) AS first_date,
       max(CAST(try_strptime(trip_dropoff_date_time, '%Y-%m-%d %H:%M:%S') AS DATE)) AS last_date
FROM ({FEED_RECORDS_LOAD_SQL}) f
"""

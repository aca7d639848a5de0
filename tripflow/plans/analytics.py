"""Analytical questions over the raw trip files.

Each is one plan: filters on bare columns (pushed to the Parquet scan), a
broadcast join to the zone lookup where names are needed, an aggregate and a
top-k without a full sort. Ties are broken explicitly.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.money import MONEY, exact_sum, exact_sum_double
from tripflow.functions.timefmt import elapsed_hours
from tripflow.operators.joins import join_both_zones, join_pickup_zone, right_join_zones
from tripflow.operators.projections import filter_between, filter_half_open
from tripflow.operators.ranking import top_k
from tripflow.tables import GREEN, YELLOW, ZONES, read_table


def short_trip_count(spark: SparkSession, root: str, start: datetime = datetime(2024, 3, 1),
                     end: datetime = datetime(2024, 4, 1), max_miles: float = 1.0) -> DataFrame:
    """Green trips picked up in ``[start, end)`` of at most ``max_miles``."""
    g = filter_half_open(read_table(spark, root, GREEN), "lpep_pickup_datetime", start, end)
    return g.where(F.col("trip_distance") <= max_miles).agg(F.count(F.lit(1)).alias("trips"))


def longest_trip_day(spark: SparkSession, root: str, below: float = 100.0) -> DataFrame:
    """Pickup date of the longest green trip under ``below`` miles (earliest
    date on ties)."""
    g = read_table(spark, root, GREEN).where(F.col("trip_distance") < below)
    per_day = g.groupBy(F.to_date("lpep_pickup_datetime").alias("pickup_date")).agg(
        F.max("trip_distance").alias("max_trip_distance")
    )
    return top_k(per_day, [F.col("max_trip_distance").desc(), F.col("pickup_date").asc_nulls_last()], 1)


def top_revenue_zone(spark: SparkSession, root: str, day: date = date(2024, 3, 18)) -> DataFrame:
    """Zone name with the highest green revenue on ``day`` (zones matched on
    the pickup id; names as stored, ids sharing a name form one group)."""
    g = filter_half_open(read_table(spark, root, GREEN), "lpep_pickup_datetime",
                         datetime.combine(day, datetime.min.time()),
                         datetime.combine(day + timedelta(days=1), datetime.min.time()))
    named = join_pickup_zone(g, read_table(spark, root, ZONES))
    per_zone = named.groupBy(F.col("pickup_zone").alias("zone")).agg(
        exact_sum_double("total_amount").alias("total_amount")
    )
    return top_k(per_zone, [F.col("total_amount").desc(), F.col("zone").asc_nulls_last()], 1)


def largest_tip_dropoff_zone(spark: SparkSession, root: str, start: datetime = datetime(2024, 3, 1),
                             end: datetime = datetime(2024, 4, 1), pickup_location: int = 161) -> DataFrame:
    """Drop-off zone of the largest tip among green trips of ``[start, end)``
    from the zone named like location ``pickup_location`` (ties: smallest
    drop-off name, NULL last)."""
    zones = read_table(spark, root, ZONES)
    name = zones.where(F.col("LocationID") == pickup_location).select(F.col("Zone").alias("_chosen"))
    g = filter_half_open(read_table(spark, root, GREEN), "lpep_pickup_datetime", start, end)
    both = join_both_zones(g, zones)
    chosen = both.join(name, both["pickup_zone"] == F.col("_chosen"))
    tipped = chosen.where(F.col("tip_amount").isNotNull()).select(
        F.col("dropoff_zone"), F.col("tip_amount")
    )
    return top_k(tipped, [F.col("tip_amount").desc(), F.col("dropoff_zone").asc_nulls_last()], 1)


def zero_fare_count(spark: SparkSession, root: str) -> DataFrame:
    """Yellow trip records whose fare is exactly zero (negative zero too)."""
    return read_table(spark, root, YELLOW).where(F.col("fare_amount") == 0.0).agg(
        F.count(F.lit(1)).alias("zero_fares")
    )


def trips_on_day(spark: SparkSession, root: str, day: date = date(2024, 3, 15)) -> DataFrame:
    """Yellow pickups between ``day`` 00:00:00 and 23:59:59, both inclusive
    (a pickup after 23:59:59 with a fraction of a second is not counted)."""
    lo = datetime.combine(day, datetime.min.time())
    hi = lo + timedelta(hours=23, minutes=59, seconds=59)
    y = filter_between(read_table(spark, root, YELLOW), "tpep_pickup_datetime", lo, hi)
    return y.agg(F.count(F.lit(1)).alias("trips"))


def longest_trip_hours(spark: SparkSession, root: str) -> DataFrame:
    """Longest yellow trip in hours, from whole epoch seconds."""
    y = read_table(spark, root, YELLOW)
    return y.agg(F.max(elapsed_hours("tpep_pickup_datetime", "tpep_dropoff_datetime")).alias("longest_trip_hours"))


def least_frequent_zone(spark: SparkSession, root: str) -> DataFrame:
    """Zone name with the fewest yellow pickups among zones that have any
    (ties: smallest name, NULL last)."""
    y = read_table(spark, root, YELLOW).select("PULocationID")
    # count per location first (the lookup join then sees one row per id)
    per_id = y.groupBy("PULocationID").agg(F.count(F.lit(1)).alias("n"))
    named = join_pickup_zone(per_id, read_table(spark, root, ZONES))
    per_zone = named.groupBy(F.col("pickup_zone").alias("zone")).agg(F.sum("n").cast("bigint").alias("trip_count"))
    return top_k(per_zone, [F.col("trip_count").asc(), F.col("zone").asc_nulls_last()], 1)


def zones_without_trips(spark: SparkSession, root: str) -> DataFrame:
    """Zones of the lookup where no yellow or green trip starts. The trips
    are reduced to their distinct pickup ids before the anti-join."""
    ids = (
        read_table(spark, root, YELLOW).select(F.col("PULocationID").cast("bigint").alias("id"))
        .unionByName(read_table(spark, root, GREEN).select(F.col("PULocationID").cast("bigint").alias("id")))
        .where(F.col("id").isNotNull())
        .distinct()
    )
    zones = read_table(spark, root, ZONES)
    return zones.join(ids, zones["LocationID"] == ids["id"], "left_anti").select("LocationID", "Borough", "Zone")


def zone_pickup_totals(spark: SparkSession, root: str) -> DataFrame:
    """Every zone of the lookup with its yellow and green pickups and their
    exact revenue; zones without trips show zero. Trips are aggregated per
    pickup id first, so the outer join to the lookup sees one row per id."""
    per_id = (
        read_table(spark, root, YELLOW).select("PULocationID", "total_amount")
        .unionByName(read_table(spark, root, GREEN).select("PULocationID", "total_amount"))
        .groupBy(F.col("PULocationID").cast("bigint").alias("PULocationID"))
        .agg(F.count(F.lit(1)).alias("trips"), exact_sum("total_amount").alias("revenue"))
    )
    joined = right_join_zones(per_id, read_table(spark, root, ZONES))
    return joined.select(
        "LocationID", "Borough", "Zone",
        F.coalesce("trips", F.lit(0)).cast("bigint").alias("trips"),
        F.coalesce("revenue", F.lit(0).cast(MONEY)).cast(MONEY).alias("revenue"),
    )


# Reference SQL (DuckDB) over the raw tables, one statement per job.
SHORT_TRIP_COUNT_SQL = """
SELECT count(*) AS trips FROM green_trips
WHERE lpep_pickup_datetime >= TIMESTAMP '2024-03-01 00:00:00'
  AND lpep_pickup_datetime < TIMESTAMP '2024-04-01 00:00:00' AND trip_distance <= 1
"""

LONGEST_TRIP_DAY_SQL = """
SELECT CAST(lpep_pickup_datetime AS DATE) AS pickup_date, max(trip_distance) AS max_trip_distance
FROM green_trips WHERE trip_distance < 100
GROUP BY 1 ORDER BY max_trip_distance DESC, pickup_date ASC NULLS LAST LIMIT 1
"""

TOP_REVENUE_ZONE_SQL = """
SELECT z.Zone AS zone, CAST(sum(CAST(g.total_amount AS DECIMAL(38, 9))) AS DOUBLE) AS total_amount
FROM green_trips g JOIN taxi_zones z ON g.PULocationID = z.LocationID
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2024-03-18 00:00:00' AND g.lpep_pickup_datetime < TIMESTAMP '2024-03-19 00:00:00'
GROUP BY z.Zone ORDER BY total_amount DESC, zone ASC NULLS LAST LIMIT 1
"""

LARGEST_TIP_DROPOFF_ZONE_SQL = """
SELECT dz.Zone AS dropoff_zone, g.tip_amount
FROM green_trips g
JOIN taxi_zones pz ON g.PULocationID = pz.LocationID
JOIN taxi_zones dz ON g.DOLocationID = dz.LocationID
WHERE g.lpep_pickup_datetime >= TIMESTAMP '2024-03-01 00:00:00' AND g.lpep_pickup_datetime < TIMESTAMP '2024-04-01 00:00:00'
  AND pz.Zone = (SELECT Zone FROM taxi_zones WHERE LocationID = 161) AND g.tip_amount IS NOT NULL
ORDER BY g.tip_amount DESC, dropoff_zone ASC NULLS LAST LIMIT 1
"""

ZERO_FARE_COUNT_SQL = "SELECT count(*) AS zero_fares FROM yellow_trips WHERE fare_amount = 0"

TRIPS_ON_DAY_SQL = """
SELECT count(*) AS trips FROM yellow_trips
WHERE tpep_pickup_datetime BETWEEN TIMESTAMP '2024-03-15 00:00:00' AND TIMESTAMP '2024-03-15 23:59:59'
"""

LONGEST_TRIP_HOURS_SQL = """
SELECT max(CAST(epoch(date_trunc('second', tpep_dropoff_datetime)) - epoch(date_trunc('second', tpep_pickup_datetime)) AS DOUBLE)
           / CAST(3600 AS DOUBLE))
       AS longest_trip_hours
FROM yellow_trips
"""

LEAST_FREQUENT_ZONE_SQL = """
SELECT z.Zone AS zone, count(*) AS trip_count
FROM yellow_trips y JOIN taxi_zones z ON y.PULocationID = z.LocationID
GROUP BY z.Zone ORDER BY trip_count ASC, zone ASC NULLS LAST LIMIT 1
"""

ZONES_WITHOUT_TRIPS_SQL = """
SELECT LocationID, Borough, Zone FROM taxi_zones
WHERE LocationID NOT IN (SELECT PULocationID FROM yellow_trips WHERE PULocationID IS NOT NULL
                         UNION SELECT PULocationID FROM green_trips WHERE PULocationID IS NOT NULL)
"""

ZONE_PICKUP_TOTALS_SQL = """
SELECT z.LocationID, z.Borough, z.Zone, coalesce(t.trips, 0) AS trips,
       CAST(coalesce(t.revenue, 0) AS DECIMAL(38, 9)) AS revenue
FROM (SELECT CAST(PULocationID AS BIGINT) AS id, count(*) AS trips,
             CAST(sum(CAST(total_amount AS DECIMAL(38, 9))) AS DECIMAL(38, 9)) AS revenue
      FROM (SELECT PULocationID, total_amount FROM yellow_trips
            UNION ALL SELECT PULocationID, total_amount FROM green_trips) u
      GROUP BY 1) t
RIGHT JOIN taxi_zones z ON t.id = z.LocationID
"""

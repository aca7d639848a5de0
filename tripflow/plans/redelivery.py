"""What monthly files that are fetched again do to the trip tables: which trips
whole-month loads lose, which copies staging leaves out, and how reports and
staged trips change."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.money import exact_sum
from tripflow.functions.timefmt import month_start, wall_literal
from tripflow.plans.ingest import DEFAULT_MONTHS, DEFAULT_SERVICES, canonical_trips, read_ingestion
from tripflow.plans.reference_sql import CANONICAL_TRIPS_SQL, DELIVERED_TRIPS_SQL, END, FIRST_FETCHES_SQL, START, STAGED_TRIPS_SQL, staged_sql
from tripflow.plans.staging import DEFAULT_END, DEFAULT_START, DAY_PARTITION, TRIP_KEY, by_pickup_time, load_staging, read_staging, stage
from tripflow.sinks.incremental import replace_matching
from tripflow.sinks.versioned import VersionedTable
from tripflow.sources.monthly import file_month, months_between_labels, scan_monthly_files
from tripflow.tables import PAYMENTS, PICKUP_COLUMN, read_table
from tripflow.workspace import new_run_dir


def first_fetches(delivered: DataFrame) -> DataFrame:
    """The rows that came when their file was fetched for the first time.

    The first times, one a file, are sent to every task: dealt out by file,
    all trips of a month would meet in one.
    """
    firsts = delivered.groupBy("source_file").agg(F.min("fetched_at").alias("fetched_at"))
    return delivered.join(F.broadcast(firsts), ["source_file", "fetched_at"], "left_semi")


def monthly_load_losses(spark: SparkSession, root: str, first_month: str = DEFAULT_MONTHS[0],
                        last_month: str = DEFAULT_MONTHS[1]) -> DataFrame:
    """Per pickup month: the trips delivered, and how many the canonical table
    keeps and loses when the files of ``first_month..last_month`` are loaded
    one month after the other.

    A load replaces every pickup month that occurs in its files, so a few late
    trips of an earlier month push out all its others: a month keeps what the
    latest files that mention it hold. Counting needs no load.
    """
    loaded = months_between_labels(first_month, last_month)
    months = [
        scan_monthly_files(spark, root, s).select(file_month().alias("file_month"), month_start(PICKUP_COLUMN[s]).alias("pickup_month"))
        for s in DEFAULT_SERVICES
    ]
    counts = months[0].unionByName(months[1]).groupBy("file_month", "pickup_month").agg(F.count("*").alias("rows"))
    last = F.max_by("rows", F.when(F.col("file_month").isin(loaded), F.col("file_month")))
    totals = counts.groupBy("pickup_month").agg(F.sum("rows").alias("source_rows"), F.coalesce(last, F.lit(0)).alias("kept_rows"))
    return totals.withColumn("lost_rows", F.col("source_rows") - F.col("kept_rows"))


def staging_outcomes(trips: DataFrame, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END) -> DataFrame:
    """Canonical rows per service and what staging ``[start, end)`` makes of
    them: ``outside_interval``, ``older_copy``, ``no_vendor``,
    ``negative_total`` or ``staged``.

    The copy that staging keeps of a trip has the greatest load time, total and
    drop-off time, yellow before green; what else tells copies apart does not
    change the outcome, so trips are aggregated, not sorted.
    """
    inside = F.coalesce((F.col("pickup_datetime") >= wall_literal(start)) & (F.col("pickup_datetime") < wall_literal(end)), F.lit(False))
    outside = trips.where(~inside).groupBy("taxi_type").agg(F.count("*").alias("rows")).select("taxi_type", F.lit("outside_interval").alias("outcome"), "rows")
    kept = F.max(F.struct("extracted_at", "total_amount", "dropoff_datetime", "taxi_type")).alias("kept")
    copies = [F.count_if(F.col("taxi_type") == s).alias(s) for s in DEFAULT_SERVICES]
    outcome = F.when(F.col("vendor_id").isNull(), "no_vendor").when(F.col("kept.total_amount") < 0, "negative_total").otherwise("staged")
    entry = lambda service, outcome, rows: F.struct(service.alias("taxi_type"), outcome.alias("outcome"), rows.cast("long").alias("rows"))
    entries = [entry(F.col("kept.taxi_type"), outcome, F.lit(1))] + [
        entry(F.lit(s), F.lit("older_copy"), F.col(s) - (F.col("kept.taxi_type") == s).cast("long")) for s in DEFAULT_SERVICES]
    judged = trips.where(inside).groupBy(*TRIP_KEY).agg(kept, *copies).select(F.inline(F.array(*entries))).where("rows > 0")
    return judged.groupBy("taxi_type", "outcome").agg(F.sum("rows").alias("rows")).unionByName(outside)


def staging_row_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Job: account for every canonical row of all months."""
    return staging_outcomes(canonical_trips(spark, root))


def report_restatement(spark: SparkSession, root: str, start: datetime = DEFAULT_START, end: datetime = DEFAULT_END) -> DataFrame:
    """Job: write a report of trips and revenue per day and service from the
    first fetch of every file, replace ``[start, end)`` (whole days) in it once
    the later fetches are there, and return each day before and after."""
    table = VersionedTable(new_run_dir(spark, "restated_report"))
    versions = []
    for name, pick in (("before", first_fetches), ("after", None)):
        staged = stage(canonical_trips(spark, root, pick=pick), read_table(spark, root, PAYMENTS), start, end)
        report = staged.groupBy(F.to_date("pickup_datetime").alias("trip_date"), "taxi_type").agg(
            F.count("*").alias("trips"), exact_sum("total_amount").alias("revenue"))
        table.replace_interval(report, "trip_date", start.date(), end.date())
        versions.append(table.read(spark).select("trip_date", "taxi_type", *[F.col(c).alias(f"{c}_{name}") for c in ("trips", "revenue")]))
    trips = [F.coalesce(c, F.lit(0)).alias(c) for c in ("trips_before", "trips_after")]
    return versions[0].join(versions[1], ["trip_date", "taxi_type"], "full").select("trip_date", "taxi_type", *trips, "revenue_before", "revenue_after")


def restage_interval(spark: SparkSession, root: str, start: datetime = datetime(2024, 3, 10, 10), end: datetime = datetime(2024, 3, 20, 14)) -> DataFrame:
    """Job: stage the first fetch of every file, then stage ``[start, end)``
    again from all fetches into the same table, and return the table. Trips
    outside the interval stay as they were."""
    target, payments = new_run_dir(spark, "restaged"), read_table(spark, root, PAYMENTS)
    for pick, low, high in ((first_fetches, DEFAULT_START, DEFAULT_END), (None, start, end)):
        schema = load_staging(stage(by_pickup_time(canonical_trips(spark, root, pick=pick)), payments, low, high), target, low, high)
    return read_staging(spark, target, schema)


def load_delivery(spark: SparkSession, root: str, target: str, service: str, source_file: str, fetched_micros: int):
    """Load one delivery (a file as fetched at one time) into the canonical
    table at ``target``: trips it delivers again are replaced, all others
    stay. The table is partitioned by service and pickup day, so that a few
    late trips of another month rewrite their days only. Returns the stored
    schema."""
    own = (F.col("source_file") == source_file) & (F.col("fetched_at") == F.timestamp_micros(F.lit(fetched_micros)))
    rows = canonical_trips(spark, root, [service], pick=lambda delivered: delivered.where(own))
    rows = rows.withColumn(DAY_PARTITION, F.to_date("pickup_datetime"))
    replace_matching(rows, f"{target}/service={service}", TRIP_KEY, DAY_PARTITION, part_follows="pickup_datetime")
    return rows.schema


def replace_redelivered_trips(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Job: load all deliveries in the order they were fetched into the
    canonical table at ``target``, a new one by default, and return it."""
    target = target or new_run_dir(spark, "redelivered")
    deliveries = [
        (r["fetched"], r["source_file"], s) for s in DEFAULT_SERVICES
        for r in scan_monthly_files(spark, root, s).select(F.unix_micros("fetched_at").alias("fetched"), "source_file").distinct().collect()]
    if not deliveries:
        return canonical_trips(spark, root)
    for fetched, source_file, service in sorted(deliveries):
        schema = load_delivery(spark, root, target, service, source_file, fetched)
    return read_ingestion(spark, target, schema)


# Reference SQL (DuckDB) over the raw tables.
MONTHLY_LOAD_LOSSES_SQL = f"""
WITH t AS (SELECT CAST(date_trunc('month', pickup_datetime) AS DATE) AS pickup_month,
                  regexp_extract(source_file, '[0-9]{{4}}-[0-9]{{2}}') AS file_month FROM ({DELIVERED_TRIPS_SQL}) d)
SELECT pickup_month, count(*) AS source_rows, count(*) FILTER (WHERE file_month = latest) AS kept_rows,
       count(*) FILTER (WHERE file_month <> latest) AS lost_rows
FROM (SELECT *, max(file_month) OVER (PARTITION BY pickup_month) AS latest FROM t) m GROUP BY pickup_month
"""

STAGING_ROW_OUTCOMES_SQL = f"""
SELECT taxi_type, CASE WHEN NOT coalesce(inside, false) THEN 'outside_interval' WHEN place > 1 THEN 'older_copy'
       WHEN vendor_id IS NULL THEN 'no_vendor' WHEN total_amount < 0 THEN 'negative_total' ELSE 'staged' END AS outcome, count(*) AS rows
FROM (
  SELECT *, row_number() OVER (PARTITION BY inside, vendor_id, pickup_datetime, pickup_location_id
      ORDER BY extracted_at DESC, total_amount DESC NULLS LAST, dropoff_datetime DESC NULLS LAST, taxi_type DESC) AS place
  FROM (SELECT *, pickup_datetime >= TIMESTAMP '{START}' AND pickup_datetime < TIMESTAMP '{END}' AS inside FROM ({CANONICAL_TRIPS_SQL}) c) i
) r GROUP BY ALL
"""

REPORT_RESTATEMENT_SQL = f"""
WITH moves AS (
  SELECT CAST(pickup_datetime AS DATE) AS trip_date, taxi_type, total_amount AS old, NULL AS new, 1 AS before, 0 AS after FROM ({staged_sql(FIRST_FETCHES_SQL)}) a
  UNION ALL SELECT CAST(pickup_datetime AS DATE), taxi_type, NULL, total_amount, 0, 1 FROM ({STAGED_TRIPS_SQL}) b)
SELECT trip_date, taxi_type, CAST(sum(before) AS BIGINT) AS trips_before, CAST(sum(after) AS BIGINT) AS trips_after,
       sum(old) AS revenue_before, sum(new) AS revenue_after FROM moves GROUP BY ALL
"""

_LOW, _HIGH = "2024-03-10 10:00:00", "2024-03-20 14:00:00"
RESTAGE_INTERVAL_SQL = f"""
SELECT * FROM ({staged_sql(FIRST_FETCHES_SQL)}) a WHERE pickup_datetime < TIMESTAMP '{_LOW}' OR pickup_datetime >= TIMESTAMP '{_HIGH}'
UNION ALL ({staged_sql(CANONICAL_TRIPS_SQL, _LOW, _HIGH)})
"""

REPLACE_REDELIVERED_TRIPS_SQL = f"""
SELECT * EXCLUDE (source_file) FROM ({DELIVERED_TRIPS_SQL}) d
QUALIFY rank() OVER (PARTITION BY taxi_type, vendor_id, pickup_datetime, pickup_location_id ORDER BY extracted_at DESC, source_file DESC) = 1
"""

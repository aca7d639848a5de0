"""Reference SQL (DuckDB dialect) for the canonical and staged trip rows.

These statements restate, in plain SQL over the raw tables, what the
ingestion and staging plans compute. Tests run them in DuckDB and compare
the results with the Spark jobs; the per-query statements next to each job
build on them.
"""

# Canonical rows of yellow and green trips with the file each came from (every
# month, repeats kept).
DELIVERED_TRIPS_SQL = """
SELECT CAST(VendorID AS BIGINT) AS vendor_id, CAST(RatecodeID AS BIGINT) AS rate_code_id,
       CAST(PULocationID AS BIGINT) AS pickup_location_id, CAST(DOLocationID AS BIGINT) AS dropoff_location_id,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS BIGINT) AS passenger_count, trip_distance,
       fare_amount, extra, mta_tax, tip_amount, tolls_amount, CAST(NULL AS DOUBLE) AS ehail_fee,
       improvement_surcharge, total_amount, CAST(payment_type AS BIGINT) AS payment_type,
       'yellow' AS taxi_type, fetched_at AS extracted_at, source_file
FROM yellow_trips
UNION ALL
SELECT CAST(VendorID AS BIGINT), CAST(RatecodeID AS BIGINT), CAST(PULocationID AS BIGINT),
       CAST(DOLocationID AS BIGINT), lpep_pickup_datetime, lpep_dropoff_datetime, store_and_fwd_flag,
       CAST(passenger_count AS BIGINT), trip_distance, fare_amount, extra, mta_tax, tip_amount,
       tolls_amount, ehail_fee, improvement_surcharge, total_amount, CAST(payment_type AS BIGINT),
       'green', fetched_at, source_file
FROM green_trips
"""

CANONICAL_TRIPS_SQL = f"SELECT * EXCLUDE (source_file) FROM ({DELIVERED_TRIPS_SQL}) d"

# The canonical rows that came when their file was fetched for the first time.
FIRST_FETCHES_SQL = f"""
SELECT * EXCLUDE (source_file) FROM ({DELIVERED_TRIPS_SQL}) d
QUALIFY extracted_at = min(extracted_at) OVER (PARTITION BY source_file)
"""

# The default run interval.
START, END = "2024-01-01 00:00:00", "2024-07-01 00:00:00"


def newest_usable_sql(trips: str, start: str, end: str) -> str:
    """Newest copy per trip key of the statement ``trips`` within
    ``[start, end)``, usable rows only."""
    return f"""
SELECT * FROM (
  SELECT *, row_number() OVER (
      PARTITION BY vendor_id, pickup_datetime, pickup_location_id
      ORDER BY extracted_at DESC NULLS LAST, total_amount DESC NULLS LAST,
               dropoff_datetime DESC NULLS LAST, CASE WHEN taxi_type = 'yellow' THEN 0 ELSE 1 END,
               payment_type DESC NULLS LAST, dropoff_location_id DESC NULLS LAST, fare_amount DESC NULLS LAST,
               tip_amount DESC NULLS LAST, trip_distance DESC NULLS LAST, passenger_count DESC NULLS LAST,
               rate_code_id DESC NULLS LAST, extra DESC NULLS LAST, mta_tax DESC NULLS LAST,
               tolls_amount DESC NULLS LAST, improvement_surcharge DESC NULLS LAST, ehail_fee DESC NULLS LAST,
               store_and_fwd_flag DESC NULLS LAST) AS rn
  FROM ({trips}) c
  WHERE pickup_datetime >= TIMESTAMP '{start}' AND pickup_datetime < TIMESTAMP '{end}'
) r
WHERE rn = 1 AND vendor_id IS NOT NULL AND NOT coalesce(total_amount < 0, false)
"""


def staged_sql(trips: str, start: str = START, end: str = END) -> str:
    """Staged trips of ``[start, end)`` among the rows of ``trips``."""
    return f"""
SELECT md5(CAST(vendor_id AS VARCHAR) || strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S')
           || CAST(pickup_location_id AS VARCHAR)) AS trip_id,
       vendor_id, pickup_datetime, dropoff_datetime,
       CAST(trunc((epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) / 60000000.0) AS BIGINT) AS duration_minutes,
       passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, pickup_location_id,
       dropoff_location_id, n.payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, CAST(total_amount AS DECIMAL(38, 9)) AS total_amount, taxi_type,
       p.payment_type_name AS payment_type_description
FROM ({newest_usable_sql(trips, start, end)}) n
LEFT JOIN payment_types p ON n.payment_type = p.payment_type_id
"""


STAGED_TRIPS_SQL = staged_sql(CANONICAL_TRIPS_SQL)

# The alternative staging of the same interval.
STAGED_TRIPS_ALT_SQL = f"""
SELECT md5(coalesce(CAST(vendor_id AS VARCHAR), '') || coalesce(strftime(pickup_datetime, '%Y-%m-%d %H:%M:%S'), '')
           || coalesce(CAST(pickup_location_id AS VARCHAR), '') || coalesce(CAST(dropoff_location_id AS VARCHAR), '')) AS trip_id,
       vendor_id, pickup_datetime, dropoff_datetime,
       CAST((epoch_us(date_trunc('minute', dropoff_datetime)) - epoch_us(date_trunc('minute', pickup_datetime))) / 60000000 AS BIGINT) AS duration_minutes,
       passenger_count, trip_distance, rate_code_id, store_and_fwd_flag, pickup_location_id,
       dropoff_location_id, n.payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
       improvement_surcharge, total_amount, taxi_type,
       p.payment_type_name AS payment_type_description
FROM ({newest_usable_sql(CANONICAL_TRIPS_SQL, START, END)}) n
LEFT JOIN payment_types p ON n.payment_type = p.payment_type_id
"""

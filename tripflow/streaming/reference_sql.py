"""Reference SQL (DuckDB dialect) for the topic jobs.

The statements decode messages with the same rules as
:mod:`tripflow.streaming.decode` (a field of the wrong JSON type is NULL, a
message without a parseable event time is dropped) and restate each job's
result over the whole topic. Tests compare the jobs with them.
"""

_INT = "CASE WHEN json_type(o, '$.{f}') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(o ->> '$.{f}' AS INTEGER) END"
_DBL = "CASE WHEN json_type(o, '$.{f}') IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN CAST(o ->> '$.{f}' AS DOUBLE) END"
_WALL = ("CASE WHEN regexp_matches(o ->> '$.{f}', '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$') "
         "THEN try_strptime(o ->> '$.{f}', '%Y-%m-%d %H:%M:%S') END")

_OBJECTS = """
SELECT topic, "partition", "offset", "timestamp",
       CASE WHEN json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN CAST(decode(value) AS JSON) END AS o
FROM topic_records WHERE topic = '{topic}'
"""

# Decodable green-trips messages as typed rows.
GREEN_DECODED_SQL = f"""
SELECT * FROM (
  SELECT "partition", "offset",
         {_WALL.format(f='lpep_pickup_datetime')} AS pickup_datetime,
         {_WALL.format(f='lpep_dropoff_datetime')} AS dropoff_datetime,
         {_INT.format(f='PULocationID')} AS PULocationID, {_INT.format(f='DOLocationID')} AS DOLocationID,
         {_INT.format(f='passenger_count')} AS passenger_count, {_DBL.format(f='trip_distance')} AS trip_distance,
         {_DBL.format(f='tip_amount')} AS tip_amount, {_DBL.format(f='total_amount')} AS total_amount
  FROM ({_OBJECTS.format(topic='green-trips')}) m
) d WHERE pickup_datetime IS NOT NULL
"""

# Decodable ride messages as typed rows, with their places in the topic.
RIDES_WITH_OFFSETS_SQL = f"""
SELECT * FROM (
  SELECT "partition", "offset", {_INT.format(f='PULocationID')} AS PULocationID, {_INT.format(f='DOLocationID')} AS DOLocationID,
         {_DBL.format(f='trip_distance')} AS trip_distance, {_DBL.format(f='total_amount')} AS total_amount,
         make_timestamp(CAST(floor({_DBL.format(f='tpep_pickup_datetime')}) AS BIGINT) * 1000) AS pickup_datetime
  FROM ({_OBJECTS.format(topic='rides')}) m
) d WHERE pickup_datetime IS NOT NULL
"""

RIDES_DECODED_SQL = f"""
SELECT PULocationID, DOLocationID, trip_distance, total_amount, pickup_datetime FROM ({RIDES_WITH_OFFSETS_SQL}) r
"""

DECODE_FROM_TIMESTAMP_SQL = f"""
WITH s AS (SELECT "partition", min("offset") AS o FROM topic_records
           WHERE topic = 'green-trips' AND "timestamp" >= TIMESTAMPTZ '2024-06-15 00:00:00+00'
           GROUP BY "partition")
SELECT g.* FROM ({GREEN_DECODED_SQL}) g JOIN s ON g."partition" = s."partition" AND g."offset" >= s.o
"""

TOPIC_FIRST_MESSAGES_SQL = """
SELECT topic, "partition", "offset", decode(value) AS value FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS rn FROM topic_records
) t WHERE rn <= 5
"""

DUPLICATE_DELIVERIES_SQL = """
SELECT topic, count(*) AS messages, count(DISTINCT value) AS distinct_values,
       count(*) - count(DISTINCT value) AS duplicates
FROM topic_records GROUP BY topic
"""

LONG_TRIP_RUNNING_COUNT_SQL = f"""
SELECT count(*) AS long_trips FROM ({GREEN_DECODED_SQL}) g WHERE trip_distance > 5.0
"""

_FIVE_MIN = "make_timestamp(CAST(floor(epoch_us(pickup_datetime) / 300000000) AS BIGINT) * 300000000)"

PICKUP_WINDOW_COUNTS_SQL = f"""
SELECT {_FIVE_MIN} AS window_start, PULocationID, count(*) AS num_trips
FROM ({GREEN_DECODED_SQL}) g GROUP BY ALL
"""

BUSIEST_PICKUP_WINDOW_SQL = f"""
SELECT * FROM ({PICKUP_WINDOW_COUNTS_SQL}) c
ORDER BY num_trips DESC, window_start ASC, PULocationID ASC NULLS LAST LIMIT 1
"""

HOURLY_TIP_TOTALS_SQL = f"""
SELECT date_trunc('hour', pickup_datetime) AS window_start,
       date_trunc('hour', pickup_datetime) + INTERVAL 1 HOUR AS window_end,
       CAST(sum(CAST(tip_amount AS DECIMAL(38, 9))) AS DOUBLE) AS total_tips
FROM ({GREEN_DECODED_SQL}) g GROUP BY ALL
"""

TOP_TIP_HOUR_SQL = f"""
SELECT * FROM ({HOURLY_TIP_TOTALS_SQL}) h WHERE total_tips IS NOT NULL
ORDER BY total_tips DESC, window_start ASC LIMIT 1
"""

HOURLY_REVENUE_UPSERT_SQL = f"""
SELECT date_trunc('hour', pickup_datetime) AS window_start, PULocationID, count(*) AS num_trips,
       CAST(sum(CAST(total_amount AS DECIMAL(38, 9))) AS DOUBLE) AS total_revenue
FROM ({RIDES_DECODED_SQL}) r GROUP BY ALL
"""

WINDOW_SUMMARY_SQL = f"""
SELECT window_start, count(*) AS locations, CAST(sum(num_trips) AS BIGINT) AS total_trips,
       CAST(round(sum(CAST(total_revenue AS DECIMAL(38, 9))), 2) AS DOUBLE) AS revenue
FROM ({HOURLY_REVENUE_UPSERT_SQL}) h GROUP BY window_start
"""

SLIDING_HOUR_TRIPS_SQL = f"""
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, PULocationID, count(*) AS num_trips FROM (
  SELECT PULocationID,
         make_timestamp((CAST(floor(epoch_us(pickup_datetime) / 900000000) AS BIGINT) - k) * 900000000) AS ws
  FROM ({RIDES_DECODED_SQL}) r, (SELECT unnest([0, 1, 2, 3]) AS k) ks
) w GROUP BY ALL
"""

LOCATION_SESSIONS_SQL = f"""
WITH e AS (SELECT PULocationID, pickup_datetime FROM ({GREEN_DECODED_SQL}) g),
f AS (SELECT *, CASE WHEN lag(pickup_datetime) OVER w IS NULL
                       OR pickup_datetime - lag(pickup_datetime) OVER w > INTERVAL 5 MINUTE THEN 1 ELSE 0 END AS new
      FROM e WINDOW w AS (PARTITION BY PULocationID ORDER BY pickup_datetime)),
s AS (SELECT *, sum(new) OVER (PARTITION BY PULocationID ORDER BY pickup_datetime
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT PULocationID, min(pickup_datetime) AS window_start, max(pickup_datetime) + INTERVAL 5 MINUTE AS window_end,
       count(*) AS trip_count
FROM s GROUP BY PULocationID, sid
"""

LONGEST_SESSION_SQL = f"""
SELECT * FROM ({LOCATION_SESSIONS_SQL}) s
ORDER BY trip_count DESC, window_start ASC, PULocationID ASC NULLS LAST LIMIT 1
"""

STREAM_LATENESS_PROFILE_SQL = f"""
WITH e AS (SELECT 'green-trips' AS topic, "partition", "offset", pickup_datetime FROM ({GREEN_DECODED_SQL}) g
           UNION ALL SELECT 'rides', "partition", "offset", pickup_datetime FROM ({RIDES_WITH_OFFSETS_SQL}) r),
l AS (SELECT topic, "partition",
             greatest(coalesce(epoch_us(max(pickup_datetime) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(pickup_datetime), 0), 0)
               / CAST(1000000 AS DOUBLE) AS lateness
      FROM e)
SELECT topic, "partition", count(*) AS messages, count(*) FILTER (WHERE lateness > 5) AS late_over_5s,
       count(*) FILTER (WHERE lateness > 600) AS late_over_10min, max(lateness) AS max_lateness_seconds
FROM l GROUP BY ALL
"""

"""Jobs without exact reference SQL: approximate answers within their error
bounds against exact counts, and round trips for file rewrites and
published messages."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tests.oracle import duck
from tripflow.plans import loads, profiling
from tripflow.plans.reference_sql import STAGED_TRIPS_SQL
from tripflow.streaming import publish
from tripflow.streaming.publish import PUBLISHED_FIELDS_SQL

ROOTS = ["sf001", "odd_dir"]


@pytest.mark.parametrize("which", ROOTS)
def test_distinct_trip_keys_within_five_percent(spark, request, which):
    root = request.getfixturevalue(which)
    got = {(r["service"], r["source_file"]): (r["rows"], r["approx_distinct_keys"])
           for r in profiling.approx_distinct_trip_keys(spark, root).collect()}
    exact = duck(root).execute("""
        SELECT service, source_file, count(*), count(DISTINCT (VendorID, pickup, PULocationID)) FROM (
          SELECT 'yellow' AS service, source_file, VendorID, tpep_pickup_datetime AS pickup, PULocationID FROM yellow_trips
          UNION ALL SELECT 'green', source_file, VendorID, lpep_pickup_datetime, PULocationID FROM green_trips) t
        GROUP BY ALL""").fetchall()
    assert len(got) == len(exact)
    for service, f, rows, distinct in exact:
        g_rows, g_distinct = got[(service, f)]
        assert g_rows == rows
        assert abs(g_distinct - distinct) <= 0.05 * distinct


def test_even_file_rewrite_writes_n_files_and_round_trips(spark, sf001):
    out = loads.even_file_rewrite(spark, sf001, "2024-03", 4).first()
    src = spark.read.parquet(f"{sf001}/yellow_trips.parquet").where(
        F.col("source_file") == "yellow_tripdata_2024-03.parquet")
    assert out["file_count"] == 4 and out["row_count"] == src.count() and out["mean_file_mib"] > 0


def test_published_messages_decode_to_their_rows(spark, sf001):
    got = publish.publish_trip_messages(spark, sf001)
    fields = got.drop("value")
    want = spark.createDataFrame(duck(sf001).execute(PUBLISHED_FIELDS_SQL).fetch_df())
    assert fields.count() == want.count()
    assert fields.exceptAll(want.select(*fields.columns)).count() == 0
    assert got.where(~F.col("value").startswith("{")).count() == 0

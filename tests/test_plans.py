"""Physical plans: filters and column pruning reach the scan, date ranges
read only their partitions, lookups are broadcast, and top-1 per key is cut
before the shuffle."""

from __future__ import annotations

import re
from datetime import date, datetime

from tripflow.plans import analytics, loads
from tripflow.plans.staging import staged_trips
from tripflow.operators.aggregates import count_rows
from tripflow.tables import YELLOW, read_table
from tests.helpers import new_root


def plan(df) -> str:
    """The physical plan, with scan metadata (filters, schema) shown whole
    rather than cut at 100 characters."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_filters_and_columns_reach_the_scan(spark, sf001):
    text = plan(analytics.top_revenue_zone(spark, sf001, date(2024, 3, 18)))
    assert "PushedFilters: [IsNotNull(lpep_pickup_datetime), GreaterThanOrEqual(lpep_pickup_datetime" in text
    assert "ReadSchema: struct<lpep_pickup_datetime:timestamp_ntz,PULocationID:int,total_amount:double>" in text
    assert "BroadcastHashJoin" in text


def test_count_star_reads_no_data_column(spark, sf001):
    text = plan(count_rows(read_table(spark, sf001, YELLOW)))
    assert "ReadSchema: struct<>" in text


def test_date_range_reads_only_matching_partitions(spark, sf001):
    folder = f"{new_root()}/copy"
    copy = loads.partitioned_clustered_copy_to(spark, sf001, folder)
    df = loads.vendors_in_range(copy, datetime(2024, 3, 1), datetime(2024, 3, 15), loads.PARTITIONED_COPY_DATE)
    text = plan(df)
    found = re.search(r"PartitionFilters: \[([^\]]*)\]", text)
    assert found, text
    filters = found.group(1)
    assert re.search(r"dropoff_date#\d+ >= 2024-03-01", filters), filters
    assert re.search(r"dropoff_date#\d+ <= 2024-03-15", filters), filters


def test_newest_copy_is_cut_before_the_shuffle(spark, sf001):
    text = plan(staged_trips(spark, sf001))
    # a partial window group limit runs on the map side of the exchange
    assert text.count("WindowGroupLimit") >= 2
    assert "BroadcastHashJoin" in text


def test_partitioned_copy_files_hold_one_date_sorted_by_vendor(spark, sf001):
    import glob

    import pyarrow.parquet as pq

    folder = f"{new_root()}/copy"
    loads.partitioned_clustered_copy_to(spark, sf001, folder)
    files = glob.glob(f"{folder}/dropoff_date=*/*.parquet")
    assert files
    for path in files:
        vendors = pq.read_table(path, columns=["VendorID"]).column(0).to_pylist()
        nulls = sum(v is None for v in vendors)
        # nulls sort first, then vendors ascending
        assert all(v is None for v in vendors[:nulls])
        rest = vendors[nulls:]
        assert rest == sorted(rest)


def test_managed_copy_holds_the_whole_table(spark, sf0001):
    before = {t.name for t in spark.catalog.listTables()}
    loads.distinct_pickup_locations(spark, sf0001)
    copy, = (t.name for t in spark.catalog.listTables() if t.name not in before and t.tableType == "MANAGED")
    given = read_table(spark, sf0001, YELLOW)
    assert spark.table(copy).columns == given.columns
    assert spark.table(copy).exceptAll(given).isEmpty() and given.exceptAll(spark.table(copy)).isEmpty()

"""Edge cases of loads, staging, reports and lookups, on rows the tests
build (including NULLs and repeats)."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    FEED_DDL,
    GREEN_DDL,
    PAYMENTS_DDL,
    YELLOW_DDL,
    ZONES_DDL,
    green_row,
    new_root,
    table,
    yellow_row,
)
from tripflow.plans import analytics, loads
from tripflow.plans.staging import stage
from tripflow.sinks.incremental import merge_insert_missing, replace_time_interval
from tripflow.sources.feed import scan_paged_json

PAYMENTS = [(i, n) for i, n in enumerate(
    ["Flex fare", "Credit card", "Cash", "No charge", "Dispute", "Unknown", "Voided trip"])]


def test_merge_inserts_every_new_row_and_never_twice(spark):
    target = f"{new_root()}/target"
    src = spark.createDataFrame([("k1", 1), ("k1", 2)], "id string, v int")
    merge_insert_missing(src, target, "id")
    assert spark.read.parquet(target).count() == 2
    merge_insert_missing(src, target, "id")
    assert spark.read.parquet(target).count() == 2


def test_empty_batch_empties_the_interval_and_keeps_other_days(spark):
    target = f"{new_root()}/t"
    rows = spark.createDataFrame(
        [(datetime(2024, 1, 1, 5), 1), (datetime(2024, 1, 2, 5), 2), (datetime(2024, 1, 3, 5), 3)],
        "ts timestamp_ntz, v int").withColumn("d", F.to_date("ts"))
    replace_time_interval(rows, target, "d", datetime(2024, 1, 1), datetime(2024, 1, 4))
    assert spark.read.parquet(target).count() == 3
    empty = rows.where("false")
    replace_time_interval(empty, target, "d", datetime(2024, 1, 2), datetime(2024, 1, 3))
    got = sorted(r["v"] for r in spark.read.parquet(target).collect())
    assert got == [1, 3]


def test_an_interval_within_days_keeps_the_rest_of_them(spark):
    ddl = "ts timestamp_ntz, v int, d date"
    row = lambda day, hour, v: (datetime(2024, 1, day, hour), v, date(2024, 1, day))
    target = f"{new_root()}/t"
    rows = spark.createDataFrame([row(1, 9, 1), row(1, 10, 2), row(1, 14, 3), row(2, 5, 4)], ddl)
    replace_time_interval(rows, target, "d", datetime(2024, 1, 1), datetime(2024, 1, 3))
    new = spark.createDataFrame([row(1, 12, 5)], ddl)
    replace_time_interval(new, target, "d", datetime(2024, 1, 1, 10), datetime(2024, 1, 1, 14), "ts")
    assert sorted(r["v"] for r in spark.read.parquet(target).collect()) == [1, 3, 4, 5]
    replace_time_interval(new.limit(0), target, "d", datetime(2024, 1, 1, 13), datetime(2024, 1, 2, 6), "ts")
    assert sorted(r["v"] for r in spark.read.parquet(target).collect()) == [1, 5]
    with pytest.raises(ValueError):
        replace_time_interval(new, target, "d", datetime(2024, 1, 1, 6), datetime(2024, 1, 2))


def _canonical(spark, rows):
    ddl = ("vendor_id bigint, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, pickup_location_id bigint, "
           "dropoff_location_id bigint, total_amount double, payment_type bigint, taxi_type string, extracted_at timestamp, "
           "passenger_count bigint, trip_distance double, fare_amount double")
    df = spark.createDataFrame(rows, ddl)
    for c in ["rate_code_id", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge", "ehail_fee"]:
        df = df.withColumn(c, F.lit(None).cast("double" if c != "rate_code_id" else "bigint"))
    return df.withColumn("store_and_fwd_flag", F.lit("N"))


def test_newest_copy_wins_even_when_it_is_dropped(spark):
    t = datetime(2024, 3, 1, 10)
    rows = [
        (1, t, t, 5, 6, 10.0, 1, "yellow", datetime(2024, 4, 1), 1, 1.0, 10.0),
        (1, t, t, 5, 6, -10.0, 1, "yellow", datetime(2024, 4, 2), 1, 1.0, -10.0),
        (2, t, t, 5, 6, 7.0, 7, "green", datetime(2024, 4, 1), 1, 1.0, 7.0),
    ]
    payments = spark.createDataFrame(PAYMENTS, PAYMENTS_DDL)
    staged = stage(_canonical(spark, rows), payments).collect()
    assert len(staged) == 1
    assert staged[0]["vendor_id"] == 2 and staged[0]["payment_type_description"] is None


def _zones(spark, root):
    # made-up zones: zone 3 shares its name with zone 1; zone 4 has no trips
    return table(spark, root, "taxi_zones", [(1, "B", "Same", "x"), (2, "B", "Other", "x"), (3, "B", "Same", "x"),
                                            (4, "B", "Empty", "x")], ZONES_DDL)


def test_ids_sharing_a_name_form_one_group_and_empty_zones_never_win(spark):
    root = new_root()
    _zones(spark, root)
    table(spark, root, "green_trips", [
        green_row(PULocationID=1, total_amount=5.0), green_row(PULocationID=3, total_amount=5.0),
        green_row(PULocationID=2, total_amount=8.0), green_row(PULocationID=99, total_amount=100.0),
    ], GREEN_DDL)
    table(spark, root, "yellow_trips", [
        yellow_row(PULocationID=1), yellow_row(PULocationID=3), yellow_row(PULocationID=2),
    ], YELLOW_DDL)
    top = analytics.top_revenue_zone(spark, root, date(2024, 3, 18)).first()
    assert (top["zone"], top["total_amount"]) == ("Same", 10.0)
    least = analytics.least_frequent_zone(spark, root).first()
    assert (least["zone"], least["trip_count"]) == ("Other", 1)
    without = [r["LocationID"] for r in analytics.zones_without_trips(spark, root).collect()]
    assert without == [4]
    totals = {r["LocationID"]: r["trips"] for r in analytics.zone_pickup_totals(spark, root).collect()}
    assert totals == {1: 2, 2: 2, 3: 2, 4: 0}


def test_vendor_range_counts_only_the_first_instant_of_the_end_date(spark):
    rows = spark.createDataFrame([
        yellow_row(VendorID=1, tpep_dropoff_datetime=datetime(2024, 3, 15, 0, 0, 0)),
        yellow_row(VendorID=2, tpep_dropoff_datetime=datetime(2024, 3, 15, 0, 0, 1)),
    ], YELLOW_DDL)
    got = loads.vendors_in_range(rows, datetime(2024, 3, 1), datetime(2024, 3, 15)).collect()
    assert [r[0] for r in got] == [1]


def test_csv_load_keeps_extra_fields_and_fails_on_bad_numbers(spark):
    from tripflow.sources.files import external_csv_table

    # made-up CSV rows: one with an extra trailing field, one with a corrupted total

    folder = new_root()
    header = ",".join(loads.YELLOW_CSV_SCHEMA.fieldNames())
    good = "1,2024-03-01 10:00:00,2024-03-01 10:10:00,1,1.5,1,N,1,2,1,7,0,0.5,1,0,1,10.5,0,EXTRA"
    with open(f"{folder}/a.csv", "w") as fh:
        fh.write(header + "\n" + good + "\n")
    df = external_csv_table(spark, "csv_extra_field", folder, loads.YELLOW_CSV_SCHEMA)
    r = df.first()
    assert r["total_amount"] == Decimal("10.5") and r["passenger_count"] == 1
    bad_folder = new_root()
    with open(f"{bad_folder}/a.csv", "w") as fh:
        fh.write(header + "\n" + good.replace(",10.5,", ",ten,") + "\n")
    with pytest.raises(Exception, match="cannot read total_amount"):
        external_csv_table(spark, "csv_bad_number", bad_folder, loads.YELLOW_CSV_SCHEMA).collect()


def _pages(spark, rows):
    return spark.createDataFrame(
        [(run, page, datetime(2024, 7, 1, 0, 0, page), body) for run, page, body in rows], FEED_DDL)


def test_feed_stops_at_the_first_empty_page(spark):
    # a feed record made up for the test
    rec = '{"vendor_name": "V", "Tip_Amt": 1.5, "Payment_Type": "Credit"}'
    pages = _pages(spark, [
        ("r1", 1, f"[{rec}, {rec}]"), ("r1", 2, f"[{rec}]"), ("r1", 3, "[]"), ("r1", 4, f"[{rec}]"),
        ("r2", 1, f'{{"data": [{rec}]}}'), ("r2", 1, f'{{"data": [{rec}]}}'), ("r2", 3, f'{{"data": [{rec}]}}'),
    ])
    got = sorted((r["run_id"], r["page"], r["position"]) for r in scan_paged_json(pages).collect())
    # r1 stops at empty page 3; r2's page 1 was landed twice and page 2 is missing
    assert got == [("r1", 1, 0), ("r1", 1, 1), ("r1", 2, 0), ("r2", 1, 0)]


def test_feed_fails_on_a_kept_page_of_another_shape(spark):
    pages = _pages(spark, [("r1", 1, '{"rows": []}')])
    with pytest.raises(Exception, match="neither a list nor a data envelope"):
        scan_paged_json(pages).collect()


def test_catalog_tables_counted_by_name_pattern(spark):
    from tripflow.operators.aggregates import table_row_counts

    spark.createDataFrame([(1,), (2,)], "x int").createOrReplaceTempView("green_tripdata_2020_01")
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("green_tripdata_2020_02")
    spark.createDataFrame([(1,)], "x int").createOrReplaceTempView("green_tripdata_2020_ext")
    got = {r["table_id"]: r["row_count"] for r in table_row_counts(spark, "green_tripdata_2020%", "%ext").collect()}
    assert got == {"green_tripdata_2020_01": 2, "green_tripdata_2020_02": 1}


def test_backfill_equals_monthly_merges_and_a_rerun_inserts_nothing(spark, sf0001):
    from tripflow.sources.monthly import scan_monthly_files
    from tripflow.workspace import new_run_dir
    from tests.oracle import normalize

    target = new_run_dir(spark, "backfill_test")
    loads.backfill_into(spark, sf0001, target)
    once = normalize(loads.read_merge_target(spark, target).collect())
    loads.backfill_into(spark, sf0001, target)
    assert normalize(loads.read_merge_target(spark, target).collect()) == once
    stepwise = new_run_dir(spark, "monthly_steps")
    for m in ["2024-01", "2024-02", "2024-03", "2024-04", "2024-05", "2024-06"]:
        loads.merge_month(loads.with_row_hash(scan_monthly_files(spark, sf0001, "yellow", [m])), stepwise)
    assert normalize(loads.read_merge_target(spark, stepwise).collect()) == once

"""Files fetched again, and what their trips replace. All rows are made up for
the tests."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import GREEN_DDL, PAYMENTS_DDL, TOPIC_DDL, YELLOW_DDL, green_row, new_root, table, yellow_row
from tripflow.operators.aggregates import group_quantiles
from tripflow.plans import profiling, redelivery
from tripflow.plans.ingest import ingest_months
from tripflow.sinks.incremental import replace_matching
from tripflow.streaming import outage


@pytest.fixture(scope="module")
def root(spark):
    at = lambda month, day, **own: yellow_row(
        tpep_pickup_datetime=datetime(2024, month, day, 10), tpep_dropoff_datetime=datetime(2024, month, day, 11), **own)
    jan, feb = ({"source_file": f"yellow_tripdata_2024-{m}.parquet", "fetched_at": datetime(2024, int(m) + 1, 5)} for m in ("01", "02"))
    again = jan | {"fetched_at": datetime(2024, 4, 1)}
    folder = new_root()
    table(spark, folder, "yellow_trips", [
        at(1, 3, total_amount=10.0, **jan), at(1, 3, total_amount=10.0, **jan), at(1, 4, total_amount=7.0, **jan), at(1, 5, VendorID=None, **jan),
        at(1, 30, total_amount=5.0, **feb), at(2, 2, total_amount=6.0, **feb),
        at(1, 3, total_amount=11.0, **again), at(1, 4, total_amount=-7.0, **again),
    ], YELLOW_DDL)
    table(spark, folder, "green_trips", [green_row(source_file="green_tripdata_2024-03.parquet"), green_row(lpep_pickup_datetime=datetime(2023, 12, 31))], GREEN_DDL)
    table(spark, folder, "payment_types", [(1, "Card")], PAYMENTS_DDL)
    return folder


def test_load_losses_equal_successive_loads(spark, root):
    target = f"{new_root()}/trips"
    for month in ("2024-01", "2024-02", "2024-03"):
        kept = ingest_months(spark, root, target, months=[month])
    counts = {r["month"]: r["count"] for r in kept.groupBy(F.trunc(F.to_date("pickup_datetime"), "month").alias("month")).count().collect()}
    got = redelivery.monthly_load_losses(spark, root).collect()
    assert {r["pickup_month"]: r["kept_rows"] for r in got} == counts
    assert sorted((r["pickup_month"].month, r["source_rows"], r["lost_rows"]) for r in got) == [(1, 7, 6), (2, 1, 0), (3, 1, 0), (12, 1, 0)]


def test_every_row_has_an_outcome(spark, root):
    got = {(r["taxi_type"], r["outcome"]): r["rows"] for r in redelivery.staging_row_outcomes(spark, root).collect()}
    assert got == {("yellow", "older_copy"): 3, ("yellow", "no_vendor"): 1, ("yellow", "negative_total"): 1, ("yellow", "staged"): 3,
                   ("green", "staged"): 1, ("green", "outside_interval"): 1}


def test_report_shows_days_before_and_after(spark, root):
    got = {r["trip_date"].strftime("%m-%d"): tuple(r)[2:] for r in redelivery.report_restatement(spark, root).where("taxi_type = 'yellow'").collect()}
    assert got == {"01-03": (1, 1, Decimal(10), Decimal(11)), "01-04": (1, 0, Decimal(7), None),
                   "01-30": (1, 1, Decimal(5), Decimal(5)), "02-02": (1, 1, Decimal(6), Decimal(6))}


def test_restaging_changes_only_its_interval(spark, root):
    got = redelivery.restage_interval(spark, root, datetime(2024, 1, 3, 10, 30), datetime(2024, 1, 4, 10, 30)).where("taxi_type = 'yellow'")
    assert sorted((r["pickup_datetime"].day, r["total_amount"]) for r in got.collect()) == [(2, 6), (3, 10), (30, 5)]


def test_redelivered_trips_replace_their_copies(spark, root):
    target = f"{new_root()}/trips"
    read = lambda df: sorted((r["pickup_datetime"], r["total_amount"]) for r in df.where("taxi_type = 'yellow'").collect())
    got = read(redelivery.replace_redelivered_trips(spark, root, target))
    assert [total for _, total in got] == [11.0, -7.0, 12.5, 5.0, 6.0]
    micros = spark.read.parquet(f"{root}/yellow_trips.parquet").agg(F.max(F.unix_micros("fetched_at"))).first()[0]
    redelivery.load_delivery(spark, root, target, "yellow", "yellow_tripdata_2024-01.parquet", micros)
    assert read(spark.read.parquet(target)) == got


def test_rows_are_replaced_by_keys_that_no_partition_follows(spark):
    target, ddl = f"{new_root()}/t", "k int, v string, part string"
    replace = lambda rows: replace_matching(spark.createDataFrame(rows, ddl), target, ["k"], "part")
    replace([(1, "a", "x"), (1, "b", "y"), (2, "c", "y"), (None, "d", "z"), (3, "e", None), (4, "f", None)])
    replace([(1, "new", "w"), (1, "new", "w"), (None, "new", "y"), (3, "new", "y")])
    got = sorted(map(tuple, spark.read.schema(ddl).parquet(target).collect()), key=str)
    assert got == sorted([(1, "new", "w"), (1, "new", "w"), (2, "c", "y"), (None, "new", "y"), (3, "new", "y"), (4, "f", None)], key=str)


def test_quantiles_are_values_of_the_group(spark):
    rows = [("a", i) for i in range(1, 111)] + [("b", 5), ("b", None), (None, 1), (None, 2)]
    got = {r["g"]: tuple(r)[1:] for r in group_quantiles(spark.createDataFrame(rows, "g string, v int"), ["g"], "v", {"half": 50, "most": 90}).collect()}
    assert got == {"a": (110, 55, 99), "b": (1, 5, 5), None: (2, 1, 2)}


def test_a_gap_between_streams_is_filled_once(spark):
    folder, base = new_root(), new_root()
    ride = lambda p, o, hour, good=True: ("rides", p, o, datetime(2024, 6, 1, hour), b'{"tpep_pickup_datetime": 0}' if good else b"{")
    # the message at offset 2 was appended late, and partition 1 ends before the outage
    table(spark, folder, "topic_records", [
        ride(0, 0, 1), ride(0, 1, 5), ride(0, 2, 2), ride(0, 3, 6, False), ride(0, 4, 9), ride(0, 5, 8), ride(1, 0, 1), ride(2, 7, 9)], TOPIC_DDL)
    stopped, restarted = datetime(2024, 6, 1, 4), datetime(2024, 6, 1, 9)
    outage.run_live(spark, folder, base, "first", until=stopped)
    outage.run_live(spark, folder, base, "second", start=restarted)
    for _ in range(2):
        outage.backfill(spark, folder, base, stopped, restarted)
        got = spark.read.parquet(f"{base}/rides").select("partition", "offset", "loaded_by").collect()
        assert sorted(map(tuple, got)) == [(0, 0, "live"), (0, 1, "backfill"), (0, 2, "backfill"), (0, 4, "live"), (0, 5, "live"), (1, 0, "live"), (2, 7, "live")]
        assert [r["offset"] for r in spark.read.parquet(f"{base}/quarantine").collect()] == [3]


@pytest.fixture
def no_small_tables(spark):
    """Joins as on tables too large to be sent to every task."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_changes_are_counted_without_dealing_trips_out_by_file(spark, root, no_small_tables):
    changes = profiling.redelivery_changes(spark, root)
    assert "SortMergeJoin" not in plan_of(changes)
    assert {tuple(r)[1:] for r in changes.where("service = 'yellow'").collect()} == {
        ("yellow_tripdata_2024-01.parquet", 4, 2, 2), ("yellow_tripdata_2024-02.parquet", 2, 0, 0)}


def test_first_fetches_are_found_without_dealing_trips_out_by_file(spark, root, no_small_tables):
    firsts = redelivery.first_fetches(spark.read.parquet(f"{root}/yellow_trips.parquet"))
    assert "SortMergeJoin" not in plan_of(firsts)
    assert firsts.count() == 6


def test_replaced_rows_move_once(spark):
    target, ddl = f"{new_root()}/t", "k int, v string, at timestamp_ntz, day date"
    row = lambda k, v, day: (k, v, day and datetime(2024, 1, day, 9), day and datetime(2024, 1, day).date())
    replace = lambda rows: replace_matching(spark.createDataFrame(rows, ddl), target, ["k", "at"], "day", part_follows="at")
    replace([row(1, "a", 1), row(1, "a", 1), row(2, "b", 1), row(None, "c", 2), row(3, "d", None), row(4, "e", 3)])
    before = {f for f in spark.read.parquet(target).where("day = '2024-01-03'").inputFiles() if "day=2024-01-03" in f}
    replace([row(1, "new", 1), row(None, "new", 2), row(None, "new", 2), row(3, "new", None)])
    stored = spark.read.schema(ddl).parquet(target)
    assert sorted([(r["k"], r["v"]) for r in stored.collect()], key=str) == sorted(
        [(1, "new"), (2, "b"), (None, "new"), (None, "new"), (3, "new"), (4, "e")], key=str)
    assert before <= set(stored.inputFiles())

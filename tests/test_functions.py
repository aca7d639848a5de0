"""Column functions: hashes, minute arithmetic, epoch conversions, casts."""

from __future__ import annotations

from datetime import datetime

import pytest

from tripflow.functions.hashing import row_hash, timestamp_text, trip_id, trip_id_skip_nulls
from tripflow.functions.money import round_money
from tripflow.functions.timefmt import (
    elapsed_hours,
    elapsed_minutes,
    format_timestamp,
    from_epoch_millis,
    minute_boundaries,
    parse_wall_time,
    to_epoch_millis,
    truncate_time,
)
from tripflow.operators.projections import cast_whole_numbers, normalize_names, snake_case


def test_row_hash_has_no_separator_so_shifted_digits_collide(spark):
    df = spark.createDataFrame([(1, 23), (12, 3)], "a int, b int")
    hashes = [r[0] for r in df.select(row_hash(["a", "b"])).collect()]
    assert hashes[0] == hashes[1] and len(hashes[0]) == 16
    sep = [r[0] for r in df.select(row_hash(["a", "b"], separator="|")).collect()]
    assert sep[0] != sep[1]


def test_null_inputs_of_the_three_hashes(spark):
    df = spark.createDataFrame([(1, datetime(2024, 1, 1, 8), None, 5)], "v int, t timestamp_ntz, pu int, do int")
    r = df.select(
        row_hash(["v", "t", "pu"]).alias("h"),
        trip_id(["v", timestamp_text("t"), "pu"]).alias("id"),
        trip_id_skip_nulls(["v", timestamp_text("t"), "pu", "do"]).alias("id2"),
    ).first()
    assert r["h"] is not None and r["id"] is None and r["id2"] is not None


def test_trip_id_text(spark):
    import hashlib

    df = spark.createDataFrame([(2, datetime(2024, 1, 5, 7, 8, 9), 161)], "v bigint, t timestamp_ntz, pu bigint")
    got = df.select(trip_id(["v", timestamp_text("t"), "pu"])).first()[0]
    assert got == hashlib.md5(b"22024-01-05 07:08:09161").hexdigest()


def test_minutes_elapsed_and_boundaries(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 0, 0, 50), datetime(2024, 1, 1, 0, 1, 10))], "a timestamp_ntz, b timestamp_ntz")
    r = df.select(elapsed_minutes("a", "b"), minute_boundaries("a", "b"), elapsed_minutes("b", "a")).first()
    assert tuple(r) == (0, 1, 0)


def test_elapsed_hours_drops_fractions(spark):
    df = spark.createDataFrame([(datetime(2024, 1, 1, 0, 0, 0, 900000), datetime(2024, 1, 1, 1, 0, 0, 100000))],
                               "a timestamp_ntz, b timestamp_ntz")
    assert df.select(elapsed_hours("a", "b")).first()[0] == 1.0


def test_epoch_millis_round_trip(spark):
    df = spark.createDataFrame([(1730429702000,)], "ms bigint")
    r = df.select(from_epoch_millis("ms").alias("t")).select("t", to_epoch_millis("t")).first()
    assert r[0] == datetime(2024, 11, 1, 2, 55, 2) and r[1] == 1730429702000


@pytest.mark.parametrize("text,ok", [("2024-06-01 10:00:00", True), ("2024-02-30 10:00:00", False),
                                     ("2024-06-01T10:00:00", False), ("2024-06-01", False), (None, False)])
def test_parse_wall_time_is_strict(spark, text, ok):
    df = spark.createDataFrame([(text,)], "s string")
    assert (df.select(parse_wall_time("s")).first()[0] is not None) == ok


def test_round_money_half_away_from_zero(spark):
    df = spark.createDataFrame([(2.675,), (-2.675,), (0.125,)], "x double")
    assert [r[0] for r in df.select(round_money("x")).collect()] == [2.68, -2.68, 0.13]


def test_whole_numbers_keep_their_declared_type_and_fractions_fail(spark):
    df = spark.createDataFrame([(1.0, 1.0), (None, 1.7), (float("nan"), 2.0)], "a double, b double")
    out = cast_whole_numbers(df, ["a", "b"])
    assert dict(out.dtypes) == {"a": "bigint", "b": "bigint"}
    assert [r[0] for r in out.select("a").collect()] == [1, None, None]
    with pytest.raises(Exception, match="not a whole number in b"):
        out.select("b").collect()


def test_times_do_not_depend_on_the_session_time_zone(spark):
    # 02:30 does not exist in New York on this day
    df = spark.sql("SELECT TIMESTAMP_NTZ'2024-03-10 02:30:10' AS a, TIMESTAMP_NTZ'2024-03-10 03:45:50.5' AS b")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            row = df.select(
                truncate_time("a", "hour").cast("string"), elapsed_minutes("a", "b"), minute_boundaries("a", "b"),
                elapsed_hours("a", "b"), format_timestamp("a"), to_epoch_millis("b") - to_epoch_millis("a")).first()
            assert tuple(row) == ("2024-03-10 02:00:00", 75, 75, 4540 / 3600, "2024-03-10 02:30:10", 4540500)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_names_are_normalized():
    assert snake_case("Trip_Pickup_DateTime") == "trip_pickup_date_time"
    assert snake_case("Tip_Amt") == "tip_amt"
    assert snake_case("vendor_name") == "vendor_name"


def test_normalize_names_maps_layout_names(spark):
    df = spark.createDataFrame([(1, 2)], "VendorID int, PULocationID int")
    assert normalize_names(df).columns == ["vendor_id", "pickup_location_id"]

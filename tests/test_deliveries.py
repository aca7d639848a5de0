"""Loads of delivered files and table comparison, with small rows made up for
the tests."""

from __future__ import annotations

import gzip
import os
from datetime import datetime
from decimal import Decimal

import pytest

from tests.helpers import new_root, table, yellow_row, YELLOW_DDL
from tripflow.operators.compare import differing_rows
from tripflow.plans.deliveries import GREEN_CSV_SCHEMA, airport_fees, append_raw_deliveries, load_green_months, load_zone_csv
from tripflow.sources.files import scan_csv_strings


def _write(text: str, name: str = "zones.csv") -> str:
    path = f"{new_root()}/{name}"
    with open(path, "w", encoding="utf-8") as out:
        out.write(text)
    return path


def test_zone_csv_keeps_text_as_written(spark):
    path = _write('Zone,extra,LocationID,Borough,service_zone\n"a ""b"", c",x,1, Queens ,N/A\nCafé,,2,"",\n')
    got = load_zone_csv(spark, path, "zones_of_a_test").orderBy("LocationID").collect()
    assert [tuple(r) for r in got] == [(1, " Queens ", 'a "b", c', "N/A"), (2, None, "Café", None)]
    load_zone_csv(spark, _write("LocationID,service_zone,Zone,Borough\n7,s,z,b\n"), "zones_of_a_test")
    assert [tuple(r) for r in spark.table("zones_of_a_test").collect()] == [(7, "b", "z", "s")]
    with pytest.raises(Exception, match="LocationID"):
        load_zone_csv(spark, _write("LocationID,service_zone,Zone,Borough\nseven,s,z,b\n"), "zones_of_a_test").collect()


def test_airport_fees_join_zones_read_as_text(spark):
    zones = scan_csv_strings(spark, _write("LocationID,service_zone\n1,A\n2,A\n3,\n4,B\n"))
    rows = [yellow_row(PULocationID=z, Airport_fee=fee) for z, fee in ((1, 1.25), (1, -1.25), (2, 0.1), (2, None), (3, None), (9, 5.0))]
    got = {r["service_zone"]: tuple(r)[1:] for r in airport_fees(spark.createDataFrame(rows, YELLOW_DDL), zones).collect()}
    assert got == {"A": (4, 3, 1, Decimal("0.1")), None: (1, 0, 1, None)}


def test_green_months_keep_the_earliest_copy(spark):
    folder, names = new_root(), GREEN_CSV_SCHEMA.fieldNames()
    row = lambda day, **own: ",".join(str({"VendorID": 2, "lpep_pickup_datetime": f"2024-01-{day:02d} 10:00:00", "PULocationID": 5} .get(n, own.get(n, ""))) for n in names)
    months = {"2024-02": [row(1, fare_amount=9), row(2)], "2024-01": [row(1, fare_amount=8), row(1, fare_amount="8.5"), row(3) + ",more,fields"]}
    for month, rows in months.items():
        with gzip.open(os.path.join(folder, f"green_tripdata_{month}.csv.gz"), "wt") as out:
            out.write("\n".join([",".join(names), *rows]) + "\n")
    target = f"{new_root()}/green"
    for _ in range(2):
        got = load_green_months(spark, folder, target).collect()
        assert sorted((r["lpep_pickup_datetime"].day, r["filename"][-11:-4], r["fare_amount"]) for r in got if r["fare_amount"]) == [
            (1, "2024-01", Decimal(8)), (1, "2024-01", Decimal("8.5"))]
        assert sorted(r["lpep_pickup_datetime"].day for r in got) == [1, 1, 2, 3]


def test_raw_deliveries_pile_up(spark):
    root, target = new_root(), f"{new_root()}/raw"
    first, again = datetime(2024, 4, 5), datetime(2024, 5, 5)
    rows = [yellow_row(fetched_at=t) for t in (again, first, first)] + [yellow_row(source_file="yellow_tripdata_2024-01.parquet", fetched_at=again)]
    given = table(spark, root, "yellow_trips", rows, YELLOW_DDL)
    log = [tuple(r)[2:] for r in append_raw_deliveries(spark, root, target).orderBy("table_rows").collect()]
    assert log == [(2, 2), (1, 3), (1, 4)]
    assert differing_rows(spark.read.parquet(target), given) == 0
    assert [r["table_rows"] for r in append_raw_deliveries(spark, root, target).orderBy("table_rows").collect()] == [6, 7, 8]


def test_differing_rows_count_both_sides(spark):
    rows = lambda *r: spark.createDataFrame(r, "k int, x double")
    a, b = rows((1, 1.0), (1, 1.0), (None, None), (2, 5.0)), rows((1, 1.0), (None, None), (2, 5.0 + 1e-12), (3, 0.0))
    assert differing_rows(a, b) == 4
    assert differing_rows(a, b, 1e-9) == 2
    assert differing_rows(rows((1, 1.0)), rows((1, 1.1)), 1e-9) == 2
    assert differing_rows(a, a) == differing_rows(a, a, 1e-9) == differing_rows(a.limit(0), a.limit(0), 1e-9) == 0

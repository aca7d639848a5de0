"""Jobs over whole trip tables move their rows no more often than they must.
All rows are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime

from tests.helpers import new_root
from tripflow.operators import compare
from tripflow.plans import loads
from tripflow.sinks.incremental import replace_time_interval


def test_the_writer_of_a_csv_reads_stored_fields(spark):
    rows = loads._for_one_task(spark.range(100, numPartitions=4).selectExpr("string(id) AS id"))
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()
    assert rows.rdd.getNumPartitions() == 1
    assert sorted(int(r["id"]) for r in rows.collect()) == list(range(100))


def test_an_interval_is_replaced_without_a_second_copy(spark, monkeypatch):
    def refuse(*_, **__):
        raise AssertionError("rows were stored twice")

    monkeypatch.setattr(type(spark.range(1)), "checkpoint", refuse)
    target, ddl = f"{new_root()}/t", "v int, at timestamp_ntz, day date"
    row = lambda v, day, hour=9: (v, datetime(2024, 1, day, hour), date(2024, 1, day))
    replace = lambda rows, low, high: replace_time_interval(spark.createDataFrame(rows, ddl), target, "day", low, high, "at")
    read = lambda: sorted(r["v"] for r in spark.read.schema(ddl).parquet(target).collect())
    replace([row(1, 1), row(2, 2), row(3, 3), row(4, 3, 20)], "2024-01-01", "2024-01-05")
    replace([row(5, 1, 10)], datetime(2024, 1, 1, 10), datetime(2024, 1, 3, 12))
    assert read() == [1, 4, 5]
    replace([], "2024-01-01", "2024-01-03")
    assert read() == [4]


def test_only_rows_that_may_differ_are_compared_in_full(spark):
    table = lambda rows: spark.createDataFrame(rows, "a int, b int")
    one = table([(1, None), (2, 2), (2, 2), (None, None)])
    assert compare._differing_groups(one, table([(2, 2), (None, None), (1, None), (2, 2)])) == []
    assert compare.differing_rows(one, table([(None, 1), (2, 2), (None, None)])) == 3

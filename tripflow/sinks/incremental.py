"""Incremental writes over Parquet tables.

Plain Parquet has no row-level ``MERGE`` or ``DELETE``, so each write
strategy is expressed with joins and partition overwrites:

* insert-only merge: anti-join the batch against the target's keys, append;
* delete-insert: the batch replaces whole partitions of the target
  (dynamic partition overwrite touches only partitions the batch writes);
* replace matching rows: the rows whose keys come again give way to the batch,
  and only the partitions that hold such keys are rewritten;
* replace an interval: the partitions of ``[start, end)`` are rewritten with
  the new rows, and a partition left with no new rows is emptied.

All assume one writer at a time; a write across partitions is not atomic,
but each is idempotent, so a failed run is repaired by running it again.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, time, timedelta
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

from tripflow.functions.timefmt import wall_literal
from tripflow.operators.joins import anti_join_new_rows


def read_if_exists(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet. With a
    known ``schema`` (partition columns included) no footer is read to infer
    it."""
    try:
        if schema is None:
            return spark.read.parquet(path)
        df = spark.read.schema(schema).parquet(path)
        df.schema  # resolves the path now, so a missing table is caught here
        return df
    except AnalysisException:
        return None


def merge_insert_missing(source: DataFrame, target_path: str, key: str,
                         partition_by: Sequence[str] = ()) -> None:
    """Insert the source rows whose ``key`` is absent from the target; never
    update. Source rows sharing a new key are all inserted."""
    spark = source.sparkSession
    target = read_if_exists(spark, target_path)
    new = source if target is None else anti_join_new_rows(source, target, key)
    if partition_by:
        # few writers per partition value, so each value gets few files
        new.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(target_path)
    else:
        new.write.mode("append").parquet(target_path)


def delete_insert(batch: DataFrame, target_path: str, partition_by: Sequence[str], gathered: bool = False) -> None:
    """Replace the target's partitions that the batch has rows for with the
    batch's rows; other partitions are left alone. With ``gathered`` each task
    already holds rows of few partitions, so they are written where they are."""
    (
        # rebalance: adaptive execution splits big partition values over
        # several tasks and merges small ones, so files come out even
        (batch if gathered else batch.hint("rebalance", *partition_by))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(target_path)
    )


def _empty_partitions(like: DataFrame, target_path: str, part_col: str, values) -> None:
    """Leave partitions without rows. Their values are dates, numbers or plain
    text."""
    empty = like.limit(0).drop(part_col)
    for v in values:
        empty.write.mode("overwrite").parquet(f"{target_path}/{part_col}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}")


def _values(df: DataFrame, col: str) -> set:
    return {r[0] for r in df.select(col).distinct().collect()}


def _files(df: DataFrame, part_col: str) -> set:
    """Partition values and the files with their rows; no data column is read."""
    return {tuple(r) for r in df.select(part_col, "_metadata.file_path").distinct().collect()}


def _in_parts(part_col: str, parts: set) -> Column:
    inside = F.col(part_col).isin([F.lit(v) for v in parts if v is not None])
    return inside | F.col(part_col).isNull() if None in parts else inside


def replace_matching(batch: DataFrame, target_path: str, keys: Sequence[str], part_col: str,
                     part_follows: str | None = None) -> None:
    """Remove the target's rows whose ``keys`` occur in the batch (NULL equals
    NULL), then add all rows of the batch, repeated ones too.

    The target is partitioned by ``part_col``. Its key columns are read to
    find the partitions to rewrite, unless ``part_follows`` names a key that
    partitions are ranges of, such as the time of a day: then only the batch's
    own partitions are read, and rows move once, into ranges of that key, to be
    both compared and written there. Only partition values reach the driver.
    """
    target = read_if_exists(batch.sparkSession, target_path, batch.schema)
    if target is None:
        delete_insert(batch, target_path, [part_col])
        return
    written = _values(batch, part_col)
    if part_follows:
        stored = target.where(_in_parts(part_col, written)).select(*batch.columns).withColumn("_new", F.lit(0))
        both = stored.unionByName(batch.withColumn("_new", F.lit(1)))
        ranges = both.repartitionByRange(part_follows, *[k for k in keys if k != part_follows])
        place = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc("_new")))
        delete_insert(ranges.withColumn("_place", place).where("_place = 1").drop("_place", "_new"), target_path, [part_col], gathered=True)
        return
    again = batch.select(*[F.col(k).alias(f"_again_{k}") for k in keys]).distinct()
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_again_{k}")) for k in keys])
    elsewhere = _values(target.join(again, same, "left_semi"), part_col) - written

    def kept(parts: set) -> DataFrame:
        return target.where(_in_parts(part_col, parts)).join(again, same, "left_anti")

    emptied = elsewhere - _values(kept(elsewhere), part_col) if elsewhere else set()
    delete_insert(kept(written | elsewhere).unionByName(batch), target_path, [part_col])
    _empty_partitions(batch, target_path, part_col, emptied)


def as_moment(v) -> datetime:
    """``v``, a moment, a day or the text of one, as a datetime."""
    if isinstance(v, str):
        v = datetime.fromisoformat(v)
    return v if isinstance(v, datetime) else datetime.combine(v, time())


def replace_time_interval(new_rows: DataFrame, target_path: str, part_col: str, start, end,
                          time_col: str | None = None, gathered: bool = False) -> None:
    """Replace the rows of ``[start, end)`` in a table partitioned by the date
    column ``part_col`` with ``new_rows`` (which must all fall inside).

    Where a bound is no midnight, ``time_col`` names the column it applies to,
    and the rest of that day is kept. Days present in the target that get no
    rows are emptied, so an empty batch empties the interval; days outside it
    are untouched. ``gathered`` is as in :func:`delete_insert`.
    """
    spark = new_rows.sparkSession
    lo, hi = as_moment(start), as_moment(end)
    whole_days = lo.time() == hi.time() == time()
    if not whole_days and time_col is None:
        raise ValueError(f"{lo} to {hi} are no whole days, and no time column is given")
    target = read_if_exists(spark, target_path, new_rows.schema)
    existing: set = set()
    rows = new_rows
    if target is not None and part_col in target.columns:
        in_range = (F.col(part_col) >= F.lit(lo.date())) & (F.col(part_col) <= F.lit((hi - timedelta(microseconds=1)).date()))
        existing = _files(target.where(in_range), part_col)
        if existing and not whole_days:
            edges = [F.lit(day) for day in {lo.date(), hi.date()}]
            inside = (F.col(time_col) >= wall_literal(lo)) & (F.col(time_col) < wall_literal(hi))
            rows = target.where(in_range & F.col(part_col).isin(edges) & ~F.coalesce(inside, F.lit(False))).unionByName(new_rows)
    if not existing:
        delete_insert(rows, target_path, [part_col], gathered)
        return
    delete_insert(rows, target_path, [part_col], gathered)
    # days that got no rows still have their files from before
    left = existing & _files(read_if_exists(spark, target_path, new_rows.schema).where(in_range), part_col)
    _empty_partitions(rows, target_path, part_col, sorted({day for day, _ in left}))

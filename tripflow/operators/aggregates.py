"""Aggregations. Spark plans each as a partial (map-side) aggregate, a
shuffle of the partial results and a final merge, so a hot key costs one
row per map task rather than all of its rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def count_rows(df: DataFrame, col: str | None = None, alias: str = "count") -> DataFrame:
    """``COUNT(*)`` or ``COUNT(col)`` (which skips NULL). ``COUNT(*)`` reads
    no data column."""
    return df.agg(F.count(F.lit(1) if col is None else F.col(col)).alias(alias))


def count_distinct(df: DataFrame, col: str, alias: str | None = None) -> DataFrame:
    """Exact number of distinct non-NULL values."""
    return df.agg(F.count_distinct(F.col(col)).alias(alias or f"distinct_{col}"))


def distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct combinations of ``columns`` (``SELECT DISTINCT``)."""
    return df.select(*columns).distinct()


def aggregate_all(df: DataFrame, measures: Mapping[str, Column]) -> DataFrame:
    """Ungrouped aggregates, such as a sum or maximum of an expression."""
    return df.agg(*[m.alias(name) for name, m in measures.items()])


def aggregate_by(df: DataFrame, keys: Sequence[str | Column], measures: Mapping[str, Column]) -> DataFrame:
    """Grouped aggregates: ``measures`` per combination of ``keys``."""
    return df.groupBy(*keys).agg(*[m.alias(name) for name, m in measures.items()])


def conditional_share(df: DataFrame, predicate: Column, alias: str = "share") -> DataFrame:
    """Share of rows meeting ``predicate``; rows where it is NULL count as
    not meeting it and stay in the denominator."""
    hit = F.count_if(F.coalesce(predicate, F.lit(False))).cast("double")
    return df.agg((hit / F.count(F.lit(1)).cast("double")).alias(alias))


def group_quantiles(df: DataFrame, keys: Sequence[str], value: str, percents: Mapping[str, int],
                    rows: str = "rows") -> DataFrame:
    """Rows and exact quantiles of ``value`` per combination of ``keys``.

    A quantile is the least value that at least that per cent of the group's
    rows do not exceed. Rows are counted per value first, so a hot group
    brings its distinct values to one task, not its rows. NULL values are not
    counted.
    """
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count("*").alias("_n"))
    group = Window.partitionBy(*keys)
    placed = counts.withColumns({"_up_to": F.sum("_n").over(group.orderBy(value)), "_all": F.sum("_n").over(group)})
    return placed.groupBy(*keys).agg(F.sum("_n").alias(rows), *[
        F.min(F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, F.col(value))).alias(name) for name, percent in percents.items()])


def time_span(df: DataFrame, ts: Column | str, first: str = "first", last: str = "last") -> DataFrame:
    """Earliest and latest value of ``ts``."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return df.agg(F.min(col).alias(first), F.max(col).alias(last))


def table_row_counts(spark: SparkSession, include: str, exclude: str | None = None,
                     tables: Sequence[str] | None = None) -> DataFrame:
    """Row counts of catalog tables chosen by a ``LIKE`` pattern on the name,
    leaving out those matching ``exclude`` (such as ``'%ext'``): the tables
    are tagged and unioned, then counted in one aggregate. Names come from
    the current database unless ``tables`` lists them."""
    names = list(tables) if tables is not None else [t.name for t in spark.catalog.listTables()]
    chosen = spark.createDataFrame([(n,) for n in names], "name string").where(F.col("name").like(include))
    if exclude:
        chosen = chosen.where(~F.col("name").like(exclude))
    frames = [spark.table(n).select(F.lit(n).alias("table_id")) for (n,) in chosen.collect()]
    if not frames:
        return spark.createDataFrame([], "table_id string, row_count bigint")
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f)
    return u.groupBy("table_id").agg(F.count(F.lit(1)).alias("row_count"))


def file_size_stats(spark: SparkSession, path: str, glob: str = "*.parquet") -> DataFrame:
    """Number of data files under ``path`` and their mean size in MiB. Only
    file metadata is listed; no content is read."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", glob)
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("length")
    )
    return files.agg(
        F.count(F.lit(1)).alias("file_count"),
        (F.avg("length") / F.lit(1024.0 * 1024.0)).alias("mean_file_mib"),
    )

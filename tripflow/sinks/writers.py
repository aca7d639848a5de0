"""Plain table writers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def write_repartitioned(df: DataFrame, path: str, n: int = 4) -> None:
    """Overwrite ``path`` with exactly ``n`` data files of near-equal row
    counts (a round-robin repartition)."""
    df.repartition(n).write.mode("overwrite").parquet(path)


def create_table_as(df: DataFrame, name: str, path: str | None = None,
                    partition_by: Sequence[str] = ()) -> DataFrame:
    """Create or replace a Parquet table from a query (the old contents are
    discarded). With ``path`` the table is external, otherwise managed."""
    w = df.write.mode("overwrite").format("parquet")
    if partition_by:
        w = w.partitionBy(*partition_by)
    if path:
        w = w.option("path", path)
    w.saveAsTable(name)
    return df.sparkSession.table(name)


def ensure_table(spark: SparkSession, name: str, schema: StructType, location: str,
                 partition_by: Sequence[str] = ()) -> str:
    """Declare a Parquet table over ``location`` if it does not exist yet
    (partition columns last); returns the table name. Nothing is written:
    writers fill the location and readers may use the name or the path. After
    writing new partitions, call :func:`register_partitions`."""
    cols = [f for f in schema.fields if f.name not in partition_by]
    cols += [schema[p] for p in partition_by]
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cols)
    part = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet{part} LOCATION '{location}'")
    return name


def register_partitions(spark: SparkSession, name: str) -> None:
    """Let readers by name see the partitions written to a table's location."""
    spark.catalog.recoverPartitions(name)


def table_name_for(location: str, label: str) -> str:
    """A stable catalog name for the table at ``location``, so declaring the
    same table again finds the existing one."""
    import hashlib

    return f"{label}_{hashlib.sha1(location.encode()).hexdigest()[:12]}"


def write_partitioned_clustered(df: DataFrame, path: str, ts: str, cluster_by: Sequence[str],
                                date_col: str = "dropoff_date") -> None:
    """Write partitioned by the calendar date of ``ts`` and, inside each
    date, sorted by ``cluster_by`` so Parquet min/max statistics let readers
    skip row groups. Rows are rebalanced by date first: each date is written
    by few tasks (adaptive execution splits a large date over several), not
    by every task."""
    out = df.withColumn(date_col, F.to_date(F.col(ts)))
    (
        out.hint("rebalance", date_col)
        .sortWithinPartitions(date_col, *cluster_by)
        .write.mode("overwrite")
        .partitionBy(date_col)
        .parquet(path)
    )


def append_load(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Append raw rows, duplicates kept."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def full_refresh(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Discard earlier contents and reload."""
    w = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a frame to SQL without storing it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def jdbc_replace_empty(df: DataFrame, url: str, table: str, properties: dict | None = None) -> None:
    """Recreate a database table, empty, from the frame's schema."""
    df.limit(0).write.jdbc(url, table, mode="overwrite", properties=properties or {})


def jdbc_append(df: DataFrame, url: str, table: str, batch_size: int = 10_000,
                properties: dict | None = None) -> None:
    """Append rows to a database table in batches of ``batch_size``."""
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    df.write.jdbc(url, table, mode="append", properties=props)

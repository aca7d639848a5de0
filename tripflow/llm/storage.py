"""Reads input tables and keeps intermediate ones in the cluster's shared
folder, where they outlive the executors that made them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripflow.tables import table_path
from tripflow.workspace import new_run_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` of ``folder``."""
    return spark.read.parquet(table_path(folder, name))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared one and read it back, which
    cuts its lineage."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

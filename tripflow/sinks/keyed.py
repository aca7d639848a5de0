"""Keyed upsert sinks for streaming results.

A stream's ``foreachBatch`` hands each micro-batch of changed result rows to
:meth:`KeyedParquetSink.upsert`. Rows are appended with the numbers of their
stream and micro-batch, and reading keeps the latest row of each key (NULL
keys equal). A write that stops half way leaves only rows that its replay
writes again, so no row is lost or wrong after a crash. From time to time the
latest rows are copied into a new version of the table, so that reading never
takes more than these and the changes since.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.sinks.versioned import VersionedTable

STREAM, BATCH = "_stream", "_batch"
# Micro-batches after which the latest rows are copied.
COMPACT_EVERY = 100


class KeyedParquetSink:
    def __init__(self, path: str, keys: Sequence[str], compact_every: int = COMPACT_EVERY):
        self.table = VersionedTable(path)
        self.keys = list(keys)
        self.compact_every = compact_every
        self.stream: int | None = None

    def upsert(self, batch: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. One numbered 0 begins a new stream, whose rows
        win over those of all earlier ones; after a restart in the middle, the
        stream keeps its number."""
        spark = batch.sparkSession
        folder = self.table.current(spark)[1]
        if self.stream is None or batch_id == 0:
            last = None if folder is None else spark.read.parquet(folder).agg(F.max(STREAM)).first()[0]
            self.stream = (last or 0) + (batch_id == 0 or last is None)
        rows = batch.withColumn(STREAM, F.lit(self.stream).cast("long")).withColumn(BATCH, F.lit(batch_id).cast("long"))
        if folder is None:
            self.table.replace(rows)
            return
        rows.write.mode("append").parquet(folder)
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(spark)

    def compact(self, spark: SparkSession) -> None:
        """Copy the latest row of every key into a new version."""
        latest = self._latest(spark)
        if latest is not None:
            self.table.replace(latest)

    def read(self, spark: SparkSession) -> DataFrame | None:
        """The latest row of every key; None before the first write."""
        latest = self._latest(spark)
        return None if latest is None else latest.drop(STREAM, BATCH)

    def _latest(self, spark: SparkSession) -> DataFrame | None:
        rows = self.table.read(spark)
        if rows is None:
            return None
        values = [c for c in rows.columns if c not in (*self.keys, STREAM, BATCH)]
        latest = rows.groupBy(*self.keys).agg(F.max(F.struct(STREAM, BATCH, *values)).alias("_latest"))
        return latest.select(*self.keys, "_latest.*").select(*rows.columns)


class SingleRowSink:
    """A sink that holds exactly the current leader row: when the leader
    changes key, the earlier key's row is gone. A write that fails leaves the
    earlier row."""

    def __init__(self, path: str):
        self.table = VersionedTable(path)

    def replace(self, row: DataFrame) -> None:
        self.table.replace(row.coalesce(1))

    def read(self, spark: SparkSession) -> DataFrame | None:
        return self.table.read(spark)

"""Running streaming queries into sinks.

Every query has its own checkpoint folder; starting it again with the same
folder resumes from the committed offsets and state, so a restart neither
loses nor repeats rows (file sinks are exactly-once, upserts are
idempotent)."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


# State partitions of a new stream. Windowed state grows with windows and keys,
# not with the data; pass more for streams with many keys.
STATE_PARTITIONS = 16


def run_until_caught_up(spark: SparkSession, writers: list[DataStreamWriter],
                        partitions: int = STATE_PARTITIONS) -> None:
    """Start the queries, each processing what its source holds when it
    starts (``availableNow``), and wait for all of them.

    A stream fixes its number of state partitions when it first starts
    (later restarts take it from the checkpoint); new streams get
    ``partitions``. The session setting is
    restored as soon as the queries have started.
    """
    for q in _start(spark, [w.trigger(availableNow=True) for w in writers], partitions):
        q.awaitTermination()


def run_in_steps(spark: SparkSession, writers: list[DataStreamWriter], partitions: int = STATE_PARTITIONS) -> None:
    """Like :func:`run_until_caught_up`, but in as many micro-batches as the
    source deals out, so that watermarks advance between them."""
    queries = _start(spark, [w.trigger(processingTime="0 seconds") for w in writers], partitions)
    try:
        for q in queries:
            q.processAllAvailable()
    finally:
        for q in queries:
            q.stop()


def _start(spark: SparkSession, writers: list[DataStreamWriter], partitions: int) -> list[StreamingQuery]:
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, str(partitions))
    try:
        return [w.start() for w in writers]
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)


def append_files(df: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Append every row to Parquet files (exactly-once file sink)."""
    return (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )


def for_each_batch(df: DataFrame, fn: Callable[[DataFrame, int], None], checkpoint: str,
                   mode: str = "update") -> DataStreamWriter:
    """Hand every micro-batch to ``fn`` (with its id) under a checkpoint."""
    return df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(mode)


def read_sink(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a sink's files with a known schema (an empty sink reads as no
    rows rather than failing)."""
    return spark.read.schema(schema).parquet(path)

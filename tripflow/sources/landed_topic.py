"""Streams a landed topic by offsets, the way a broker would serve it.

A stream over files takes whole files; this source takes a number of offsets
per partition and micro-batch, from any offset on. Its position is the next
offset of every partition, which Spark keeps in the stream's checkpoint.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tripflow.sources.topic import TOPIC_SCHEMA, read_topic

# Offsets that one task reads at most.
TASK_OFFSETS = 250_000
_ARROW = pa.schema([
    ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
    ("timestamp", pa.timestamp("us", "UTC")), ("value", pa.binary()),
])


@dataclass
class OffsetRange(InputPartition):
    """Offsets from ``first`` up to but without ``end`` of one partition."""

    partition: int
    first: int
    end: int


class LandedTopicReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.topic = options["path"], options["topic"]
        self.start, self.planned, self.end = (json.loads(options[name]) for name in ("startingoffsets", "plannedoffsets", "endingoffsets"))
        self.steps = json.loads(options["offsetspertrigger"])

    def initialOffset(self) -> dict:
        return self.start

    def latestOffset(self) -> dict:
        """One step past what was planned last, up to the end."""
        self.planned = {p: max(self.planned[p], min(self.planned[p] + self.steps[p], end)) for p, end in self.end.items()}
        return self.planned

    def partitions(self, start: dict, end: dict) -> list[OffsetRange]:
        return [
            OffsetRange(int(p), first, min(first + TASK_OFFSETS, last))
            for p, last in end.items() for first in range(start.get(p, self.start[p]), last, TASK_OFFSETS)
        ]

    def read(self, partition: OffsetRange) -> Iterator[pa.RecordBatch]:
        own = (ds.field("topic") == self.topic) & (ds.field("partition") == partition.partition)
        wanted = own & (ds.field("offset") >= partition.first) & (ds.field("offset") < partition.end)
        for batch in ds.dataset(self.path, format="parquet").to_batches(columns=_ARROW.names, filter=wanted):
            yield batch.cast(_ARROW)


class LandedTopic(DataSource):
    """Stream source ``landed_topic``; see :func:`read_landed_stream`."""

    @classmethod
    def name(cls) -> str:
        return "landed_topic"

    def schema(self):
        return TOPIC_SCHEMA

    def streamReader(self, schema) -> LandedTopicReader:
        return LandedTopicReader(self.options)


def offset_at(instant: datetime) -> Column:
    """Aggregate over a partition's messages: the first offset appended at or
    after ``instant`` (UTC), NULL if there is none."""
    return F.min(F.when(F.col("timestamp") >= F.timestamp_seconds(F.lit(instant.replace(tzinfo=timezone.utc).timestamp())), F.col("offset")))


def planned_offsets(spark: SparkSession, checkpoint: str) -> dict[str, int]:
    """The position that a stream's checkpoint holds; empty for a new stream."""
    try:
        logs = spark.read.text(f"{checkpoint}/offsets", wholetext=True)
    except AnalysisException:
        return {}
    batches = logs.select(F.regexp_extract(F.input_file_name(), r"\d+$", 0).cast("long").alias("batch"), "value")
    last = batches.agg(F.max_by("value", "batch")).first()[0]
    return json.loads(last.splitlines()[-1]) if last else {}


def read_landed_stream(spark: SparkSession, path: str, topic: str, checkpoint: str,
                       start: datetime | None = None, steps: int = 8, until: datetime | None = None) -> DataFrame:
    """Stream ``topic`` from the landed files at ``path`` up to the end they
    have now, in about ``steps`` micro-batches that advance all partitions
    together.

    A new stream begins at the first offset of every partition or, with
    ``start`` (UTC), at the first message appended at or after it; a partition
    without such a message is left out until it has one. With ``until`` (UTC)
    it ends before the first message appended at or after it. A stream whose
    ``checkpoint`` exists goes on where it stopped. The files must be readable
    by Arrow, which knows local paths and the usual object stores. Run it with
    ``run_in_steps``: a run that takes everything at once has one micro-batch.
    """
    messages = read_topic(spark, path, topic)
    first_offset = F.min("offset") if start is None else offset_at(start)
    end_offset = F.max("offset") + 1 if until is None else F.coalesce(offset_at(until), F.max("offset") + 1)
    bounds = messages.groupBy("partition").agg(first_offset.alias("first"), end_offset.alias("end"))
    rows = bounds.where("first is not null").collect()
    known = planned_offsets(spark, checkpoint)
    first = {str(r["partition"]): r["first"] for r in rows}
    end = {str(r["partition"]): r["end"] for r in rows}
    planned = {p: known.get(p, first[p]) for p in end}
    spark.dataSource.register(LandedTopic)
    return spark.readStream.format("landed_topic").options(
        path=path, topic=topic, startingOffsets=json.dumps(first), plannedOffsets=json.dumps(planned), endingOffsets=json.dumps(end),
        offsetsPerTrigger=json.dumps({p: max(1, -(-(end[p] - planned[p]) // steps)) for p in end}),
    ).load()

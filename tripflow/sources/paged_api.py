"""Reads a paged record API in parallel.

The caller gives a function that fetches one page; this module deals the
pages out to tasks. Rows have the shape of landed pages, so
:func:`tripflow.sources.feed.scan_paged_json` takes them as they are.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

PAGES_DDL = "run_id string, page bigint, fetched_at timestamp, body string"
# Pages that one task asks for, one after the other.
TASK_PAGES = 50


@dataclass
class PageRange(InputPartition):
    first: int
    end: int


def holds_no_records(body: str) -> bool:
    """Whether a page is empty, which is how an API says that it has no more."""
    content = json.loads(body)
    return not (content.get("data") if isinstance(content, dict) else content)


def read_pages(spark: SparkSession, fetch: Callable[[int], str | None], run_id: str, last_page: int,
               task_pages: int = TASK_PAGES) -> DataFrame:
    """Fetch pages 1 to ``last_page``, ``task_pages`` to a task.

    ``fetch`` gets a page number and returns the page's JSON text, or None if
    there is no such page; it runs on the executors and must be picklable. A
    task stops after its first empty or missing page, which is kept as the
    sign of the end. ``last_page`` only bounds the tasks: it may lie far behind
    the end, where every task costs one request. Each use of the frame asks the
    API anew, so land it before using it twice. A request that fails should
    raise: Spark then repeats the task.
    """

    class PageReader(DataSourceReader):
        def partitions(self) -> list[PageRange]:
            return [PageRange(first, min(first + task_pages, last_page + 1)) for first in range(1, last_page + 1, task_pages)]

        def read(self, partition: PageRange) -> Iterator[tuple]:
            for page in range(partition.first, partition.end):
                body = fetch(page)
                yield run_id, page, datetime.now(timezone.utc), "[]" if body is None else body
                if body is None or holds_no_records(body):
                    return

    class PagedApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_api"

        def schema(self) -> str:
            return PAGES_DDL

        def reader(self, schema) -> PageReader:
            return PageReader()

    spark.dataSource.register(PagedApi)
    return spark.read.format("paged_api").load()

"""Monthly trip files.

Trips arrive as one file per service and month, named
``<service>_tripdata_<yyyy-MM>.<ext>``; rows carry that name in
``source_file``. Months are chosen by name, so a scan of some months reads
only their rows (the name predicate is pushed to the Parquet scan).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.tables import FHV, TRIP_TABLES, read_table

_TABLE_OF = {**TRIP_TABLES, "fhv": FHV}
_EXT = {"yellow": "parquet", "green": "parquet", "fhv": "csv.gz"}


def monthly_file_name(service: str, month: str) -> str:
    """``yellow`` and ``2024-03`` -> ``yellow_tripdata_2024-03.parquet``."""
    return f"{service}_tripdata_{month}.{_EXT[service]}"


def file_month(source_file: Column | str = "source_file") -> Column:
    """The ``yyyy-MM`` label in a monthly file name."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.regexp_extract(c, r"_tripdata_(\d{4}-\d{2})", 1)


def months_between_labels(first: str, last: str) -> list[str]:
    """Month labels from ``first`` to ``last`` inclusive (``yyyy-MM``)."""
    y, m = map(int, first.split("-"))
    ly, lm = map(int, last.split("-"))
    out = []
    while (y, m) <= (ly, lm):
        out.append(f"{y:04d}-{m:02d}")
        m += 1
        if m > 12:
            y, m = y + 1, 1
    return out


def scan_monthly_files(spark: SparkSession, root: str, service: str,
                       months: Sequence[str] | None = None) -> DataFrame:
    """Rows of one service's monthly files, optionally only some months.
    Unknown services raise ``KeyError``; months with no file give no rows."""
    df = read_table(spark, root, _TABLE_OF[service])
    if months is not None:
        names = [monthly_file_name(service, m) for m in months]
        df = df.where(F.col("source_file").isin(names))
    return df

"""Parquet and CSV readers and external tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripflow.operators.projections import cast_checked


def scan_parquet(spark: SparkSession, paths: str | Sequence[str],
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Read Parquet; with ``columns`` only those are read from the files."""
    ps = [paths] if isinstance(paths, str) else list(paths)
    df = spark.read.parquet(*ps)
    return df.select(*columns) if columns else df


def scan_csv_strings(spark: SparkSession, path: str) -> DataFrame:
    """Read a header CSV with every column as text, exactly as written:
    blanks stay, and a doubled quote inside quotes is one. Empty fields,
    quoted or not, are NULL."""
    text = spark.read.csv(path, header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    return text.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in text.columns])


def scan_csv_typed(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """Read the columns that ``types`` names from a header CSV, in that
    order, whatever their order in the file. A value that doesn't convert
    fails the read."""
    text = scan_csv_strings(spark, path)
    return text.select(*[F.col(c) if kind == "string" else cast_checked(c, kind, c).alias(c) for c, kind in types.items()])


def external_csv_table(spark: SparkSession, name: str, location: str, schema: StructType,
                       file_name: str | None = None) -> DataFrame:
    """Define a catalog table over CSV files left in place and read it with
    ``schema``. Columns are taken by position; the header line is skipped and
    extra trailing fields are ignored, while a value that does not convert to
    its column's type fails the read (the table holds text, which is then
    cast strictly). ``file_name`` adds a column with the name of each row's
    file. A gzipped file is read by one task."""
    cols = ", ".join(f"`{f.name}` string" for f in schema.fields)
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({cols}) USING csv "
        f"OPTIONS (header 'true', mode 'PERMISSIVE') LOCATION '{location}'"
    )
    text = spark.table(name)
    names = [F.col("_metadata.file_name").alias(file_name)] if file_name else []
    return text.select(*names, *[
        (F.col(f.name) if f.dataType.simpleString() == "string"
         else cast_checked(f.name, f.dataType.simpleString(), f.name)).alias(f.name)
        for f in schema.fields
    ])


def external_parquet_table(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Define a catalog table over Parquet files, with no copy."""
    spark.catalog.createTable(name, path=location, source="parquet")
    return spark.table(name)

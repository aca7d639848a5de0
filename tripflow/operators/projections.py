"""Projections, renames, casts and filters."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tripflow.functions.timefmt import wall_literal

# Raw trip column names (lower-cased) and their canonical names.
CANONICAL_NAMES = {
    "vendorid": "vendor_id",
    "ratecodeid": "rate_code_id",
    "pulocationid": "pickup_location_id",
    "dolocationid": "dropoff_location_id",
    "tpep_pickup_datetime": "pickup_datetime",
    "tpep_dropoff_datetime": "dropoff_datetime",
    "lpep_pickup_datetime": "pickup_datetime",
    "lpep_dropoff_datetime": "dropoff_datetime",
}


def project(df: DataFrame, columns: Sequence[str | Column]) -> DataFrame:
    """Select columns, aliases or expressions."""
    return df.select(*columns)


def normalize_names(df: DataFrame, renames: Mapping[str, str] = CANONICAL_NAMES) -> DataFrame:
    """Lower-case every column name, then apply ``renames``."""
    lowered = df.toDF(*[c.lower() for c in df.columns])
    present = {k: v for k, v in renames.items() if k in lowered.columns}
    return lowered.withColumnsRenamed(present)


def snake_case(name: str) -> str:
    """``Trip_Pickup_DateTime`` -> ``trip_pickup_date_time``."""
    s = re.sub(r"(?<=[a-z0-9])(?=[A-Z])", "_", name)
    s = re.sub(r"_+", "_", s)
    return s.lower()


def cast_whole_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast the listed columns that exist to bigint, whatever their values.

    NaN counts as NULL. A fraction, or a number out of range, fails the job,
    so a column never changes its declared type.
    """
    def cast(c: str) -> Column:
        value = F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double"))
        whole = F.col(c).try_cast("bigint")
        bad = value.isNotNull() & ~F.coalesce(whole.cast("double") == value, F.lit(False))
        message = F.concat(F.lit(f"not a whole number in {c}: "), F.col(c).cast("string"))
        return F.when(bad, F.raise_error(message).cast("bigint")).when(value.isNotNull(), whole)

    return df.withColumns({c: cast(c) for c in columns if c in df.columns})


def keep_schema_columns(df: DataFrame, schema: StructType | Sequence[str]) -> DataFrame:
    """Keep the listed columns that exist, in the listed order."""
    names = schema.fieldNames() if isinstance(schema, StructType) else list(schema)
    return df.select(*[c for c in names if c in df.columns])


def add_provenance(df: DataFrame, service: str | None = None,
                   extracted_at: Column | datetime | None = None,
                   file_name: bool = False) -> DataFrame:
    """Add the service, the load time and, for file scans, the file name."""
    out = df
    if service is not None:
        out = out.withColumn("taxi_type", F.lit(service))
    if extracted_at is not None:
        ts = extracted_at if isinstance(extracted_at, Column) else F.lit(extracted_at)
        out = out.withColumn("extracted_at", ts.cast("timestamp"))
    if file_name:
        out = out.withColumn("filename", F.col("_metadata.file_name"))
    return out


def cast_strict(df: DataFrame, types: Mapping[str, str | DataType]) -> DataFrame:
    """Cast columns so that a bad value fails the job (ANSI casting)."""
    return df.select(
        *[
            F.expr(f"cast(`{c}` as {t if isinstance(t, str) else t.simpleString()})").alias(c)
            if c in types else F.col(c)
            for c in df.columns
        ]
    )


def cast_checked(text: Column | str, to: str, what: str) -> Column:
    """Cast text to ``to``; NULL stays NULL and a value that does not
    convert fails the job (whatever the ANSI setting)."""
    t = F.col(text) if isinstance(text, str) else text
    cast = t.try_cast(to)
    return F.when(t.isNotNull() & cast.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot read {what} as {to}: "), t))).otherwise(cast).cast(to)


def fill_defaults(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULLs with defaults (a missing passenger count becomes 1)."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in defaults.items()})


def filter_half_open(df: DataFrame, ts: str, start, end) -> DataFrame:
    """``start <= ts < end``, with bare-column comparisons so the bounds reach
    the Parquet scan."""
    return df.where((F.col(ts) >= wall_literal(start)) & (F.col(ts) < wall_literal(end)))


def filter_between(df: DataFrame, col: str, low, high) -> DataFrame:
    """Both ends inclusive."""
    return df.where(F.col(col).between(wall_literal(low), wall_literal(high)))


def filter_compare(df: DataFrame, predicate: Column | str) -> DataFrame:
    """Keep rows meeting a comparison predicate."""
    return df.where(predicate)


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows missing any of ``columns``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def filter_like(df: DataFrame, col: str, include: str | None = None,
                exclude: str | None = None) -> DataFrame:
    """SQL ``LIKE`` and ``NOT LIKE`` (``%`` any run, ``_`` any one character)."""
    out = df
    if include is not None:
        out = out.where(F.col(col).like(include))
    if exclude is not None:
        out = out.where(~F.col(col).like(exclude))
    return out

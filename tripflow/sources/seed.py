"""Small typed lookups loaded as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

PAYMENT_LOOKUP_SCHEMA = StructType(
    [
        StructField("payment_type_id", LongType(), False),
        StructField("payment_type_name", StringType(), False),
    ]
)


def load_seed(spark: SparkSession, path: str, schema: StructType, fmt: str = "parquet") -> DataFrame:
    """Read a small lookup with a declared schema (CSV with a header, or
    Parquet cast to the schema)."""
    if fmt == "csv":
        return spark.read.schema(schema).option("header", True).csv(path)
    df = spark.read.parquet(path)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])

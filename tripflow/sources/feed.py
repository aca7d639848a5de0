"""Pages landed from a paged record API.

Each landed page is a row ``(run_id, page, fetched_at, body)``; ``body`` is
JSON, either a list of records or an envelope ``{"data": [...]}``. A run is
read from page 1 upward and stops at its first empty page or at the first
missing page number; later pages are not part of the run. A page landed
twice counts once.

Everything is done with joins and aggregates over page metadata, so runs of
any length and any number of runs are handled in parallel; no page list is
gathered on the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tripflow.operators.projections import snake_case

# Fields of one feed record as the API names them, with their types.
FEED_RECORD = StructType(
    [
        StructField("vendor_name", StringType()),
        StructField("Trip_Pickup_DateTime", StringType()),
        StructField("Trip_Dropoff_DateTime", StringType()),
        StructField("Passenger_Count", LongType()),
        StructField("Trip_Distance", DoubleType()),
        StructField("Start_Lon", DoubleType()),
        StructField("Start_Lat", DoubleType()),
        StructField("Rate_Code", StringType()),
        StructField("store_and_forward", StringType()),
        StructField("End_Lon", DoubleType()),
        StructField("End_Lat", DoubleType()),
        StructField("Payment_Type", StringType()),
        StructField("Fare_Amt", DoubleType()),
        StructField("surcharge", DoubleType()),
        StructField("mta_tax", DoubleType()),
        StructField("Tip_Amt", DoubleType()),
        StructField("Tolls_Amt", DoubleType()),
        StructField("Total_Amt", DoubleType()),
    ]
)


def _parse_pages(pages: DataFrame, record: StructType) -> DataFrame:
    body = F.ltrim(F.col("body"))
    as_list = F.from_json(F.col("body"), ArrayType(record))
    as_envelope = F.from_json(F.col("body"), StructType([StructField("data", ArrayType(record))]))
    records = (
        F.when(body.startswith("["), as_list)
        .when(body.startswith("{"), as_envelope["data"])
    )
    return pages.withColumn("_records", records)


def scan_paged_json(pages: DataFrame, record: StructType = FEED_RECORD) -> DataFrame:
    """Records of the kept pages of every run, one row per record with
    ``run_id, page, position`` and the record's fields renamed to lower snake
    case. A kept page that is neither a list nor an envelope fails the job."""
    # a page landed twice counts once (its copies are equal; keep the first)
    distinct_pages = pages.groupBy("run_id", "page").agg(
        F.min_by("body", "fetched_at").alias("body")
    )
    parsed = _parse_pages(distinct_pages, record)
    meta = parsed.select(
        "run_id", "page",
        (F.col("_records").isNotNull() & (F.size("_records") == 0)).alias("_empty"),
    )
    # first empty page of each run
    first_empty = meta.where("_empty").groupBy("run_id").agg(F.min("page").alias("_stop"))
    # first missing page number: p + 1 where p is present (or p = 0) and p + 1 is not
    present = meta.select("run_id", "page")
    starts = present.select("run_id").distinct().withColumn("page", F.lit(0).cast("long"))
    after = present.unionByName(starts).select("run_id", (F.col("page") + 1).alias("page"))
    first_gap = after.join(present, ["run_id", "page"], "left_anti").groupBy("run_id").agg(
        F.min("page").alias("_gap")
    )
    cut = first_gap.join(first_empty, "run_id", "left").select(
        "run_id", F.least(F.col("_gap"), F.coalesce(F.col("_stop"), F.col("_gap"))).alias("_cut")
    )
    kept = parsed.join(cut, "run_id").where(F.col("page") < F.col("_cut"))
    checked = kept.withColumn(
        "_records",
        F.when(
            F.col("_records").isNull(),
            F.raise_error(F.concat(F.lit("feed page is neither a list nor a data envelope: run "),
                                   F.col("run_id"), F.lit(" page "), F.col("page").cast("string"))),
        ).otherwise(F.col("_records")),
    )
    exploded = checked.select("run_id", "page", F.posexplode("_records").alias("position", "_r"))
    return exploded.select(
        "run_id",
        "page",
        F.col("position").cast("int").alias("position"),
        *[F.col("_r")[f.name].alias(snake_case(f.name)) for f in record.fields],
    )

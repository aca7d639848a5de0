"""Loading jobs: replace-and-append loads, monthly insert-only merges and
backfills, CSV landing through an external table, even-file rewrites,
partitioned and clustered copies, and the payment lookup seed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripflow.functions.hashing import row_hash
from tripflow.functions.timefmt import WALL_SECONDS, format_timestamp
from tripflow.operators.aggregates import count_rows, file_size_stats
from tripflow.operators.checks import check_not_null, check_unique, enforce, run_checks
from tripflow.operators.projections import filter_between
from tripflow.sinks.incremental import merge_insert_missing
from tripflow.sinks.writers import (
    create_table_as,
    ensure_table,
    register_partitions,
    table_name_for,
    write_partitioned_clustered,
    write_repartitioned,
)
from tripflow.sources.files import external_csv_table, external_parquet_table
from tripflow.sources.monthly import file_month, months_between_labels, scan_monthly_files
from tripflow.sources.seed import PAYMENT_LOOKUP_SCHEMA, load_seed
from tripflow.tables import PAYMENTS, YELLOW, ZONES, read_table, table_path
from tripflow.workspace import new_run_dir, new_table_name

# The trip columns of a yellow monthly file, in file order.
YELLOW_TRIP_COLUMNS = [
    "VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "RatecodeID", "store_and_fwd_flag", "PULocationID", "DOLocationID",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "Airport_fee",
]

# Fields hashed into the content id of a merged row, in order.
ROW_HASH_FIELDS = ["VendorID", "tpep_pickup_datetime", "tpep_dropoff_datetime", "PULocationID", "DOLocationID"]

MERGE_PARTITION = "pickup_date"


def _money() -> DecimalType:
    return DecimalType(38, 9)


# Positional schema of a yellow monthly CSV file (18 columns).
YELLOW_CSV_SCHEMA = StructType(
    [
        StructField("VendorID", StringType()),
        StructField("tpep_pickup_datetime", TimestampNTZType()),
        StructField("tpep_dropoff_datetime", TimestampNTZType()),
        StructField("passenger_count", LongType()),
        StructField("trip_distance", _money()),
        StructField("RatecodeID", StringType()),
        StructField("store_and_fwd_flag", StringType()),
        StructField("PULocationID", StringType()),
        StructField("DOLocationID", StringType()),
        StructField("payment_type", LongType()),
        StructField("fare_amount", _money()),
        StructField("extra", _money()),
        StructField("mta_tax", _money()),
        StructField("tip_amount", _money()),
        StructField("tolls_amount", _money()),
        StructField("improvement_surcharge", _money()),
        StructField("total_amount", _money()),
        StructField("congestion_surcharge", _money()),
    ]
)


def month_rows(spark: SparkSession, root: str, service: str, month: str) -> DataFrame:
    """Rows of one service's monthly file for ``month``."""
    return scan_monthly_files(spark, root, service, [month])


# ---------------------------------------------------------------- replace + append


def load_trips_and_zones(spark: SparkSession, root: str, month: str = "2024-03",
                         batch_rows: int = 100_000, trips_table: str = "yellow_month", zones_table: str = "zone_lookup") -> DataFrame:
    """Job: replace a trips table and a zones table and fill them.

    Each table is first recreated empty from the frame's schema, then rows
    are appended (trips in files of at most ``batch_rows`` rows). The tables
    are catalog tables here; :func:`tripflow.sinks.writers.jdbc_replace_empty`
    and :func:`tripflow.sinks.writers.jdbc_append` do the same against a
    database. Returns the trips table read back.
    """
    trips = month_rows(spark, root, "yellow", month).select(*YELLOW_TRIP_COLUMNS)
    zones = read_table(spark, root, ZONES)
    base = new_run_dir(spark, "trips_and_zones")
    for df, name in ((trips, trips_table), (zones, zones_table)):
        create_table_as(df.limit(0), name, path=f"{base}/{name}")
        df.write.option("maxRecordsPerFile", batch_rows).insertInto(name)
    return spark.table(trips_table)


# ---------------------------------------------------------------- monthly merge


def with_row_hash(df: DataFrame) -> DataFrame:
    """Tag rows with ``unique_row_id`` (MD5 of the hashed fields) and
    ``filename`` (the monthly file's name), in front of the trip columns."""
    return df.select(
        row_hash(ROW_HASH_FIELDS).alias("unique_row_id"),
        F.col("source_file").alias("filename"),
        *YELLOW_TRIP_COLUMNS,
    )


def merge_month(source: DataFrame, target_path: str, pickup: str = "tpep_pickup_datetime") -> None:
    """Insert-only merge of hashed rows into a target partitioned by pickup
    date (declared first if absent): rows whose ``unique_row_id`` is absent
    are appended."""
    rows = source.withColumn(MERGE_PARTITION, F.to_date(pickup))
    name = ensure_table(source.sparkSession, table_name_for(target_path, "trips_merge"), rows.schema,
                        target_path, [MERGE_PARTITION])
    merge_insert_missing(rows, target_path, "unique_row_id", [MERGE_PARTITION])
    register_partitions(source.sparkSession, name)


def read_merge_target(spark: SparkSession, target_path: str) -> DataFrame:
    """The merge target without its partition column."""
    return spark.read.parquet(target_path).drop(MERGE_PARTITION)


def monthly_merge_load(spark: SparkSession, root: str, month: str = "2024-03") -> DataFrame:
    """Job: merge one yellow month into an empty target twice (the second
    load inserts nothing) and return the target."""
    target = new_run_dir(spark, "merge_target")
    source = with_row_hash(month_rows(spark, root, "yellow", month))
    merge_month(source, target)
    merge_month(source, target)
    return read_merge_target(spark, target)


def earliest_month_rows(hashed: DataFrame) -> DataFrame:
    """Of hashed rows from several months, keep for each ``unique_row_id``
    the rows of its earliest month, as successive monthly merges would.

    The earliest month per id is an aggregate (partially merged before the
    shuffle) joined back on the id."""
    # months as yyyyMM integers keep the aggregate hash-based
    months = hashed.withColumn("_month", F.regexp_replace(file_month("filename"), "-", "").cast("int"))
    first = months.groupBy("unique_row_id").agg(F.min("_month").alias("_first"))
    return months.join(first, "unique_row_id").where(F.col("_month") == F.col("_first")).drop("_month", "_first")


def backfill_months(spark: SparkSession, root: str, first_month: str = "2024-01",
                    last_month: str = "2024-06") -> DataFrame:
    """Job: load yellow months ``first_month..last_month`` into a fresh merge
    target and return it (see :func:`backfill_into`)."""
    target = new_run_dir(spark, "backfill_target")
    backfill_into(spark, root, target, first_month, last_month)
    return read_merge_target(spark, target)


def backfill_into(spark: SparkSession, root: str, target: str, first_month: str = "2024-01",
                  last_month: str = "2024-06") -> None:
    """Backfill months into the merge target at ``target`` as one scan and
    one insert-only merge, equal to merging the months one by one in order:
    each id keeps its earliest month's rows. Running it again inserts
    nothing."""
    months = months_between_labels(first_month, last_month)
    merge_month(earliest_month_rows(with_row_hash(scan_monthly_files(spark, root, "yellow", months))), target)


# ---------------------------------------------------------------- CSV landing


def _csv_text(df: DataFrame) -> DataFrame:
    """Text of the CSV fields: whole-number doubles as integers, times as
    ``yyyy-MM-dd HH:mm:ss``, NULL left NULL (written as an empty field)."""
    out = []
    for name in YELLOW_CSV_SCHEMA.fieldNames():
        dtype = dict(df.dtypes)[name]
        c = F.col(name)
        if dtype in ("double", "float"):
            txt = F.regexp_replace(F.regexp_replace(c.cast("decimal(38,9)").cast("string"), "0+$", ""), r"\.$", "")
        elif dtype.startswith("timestamp"):
            txt = format_timestamp(c, WALL_SECONDS)
        else:
            txt = c.cast("string")
        out.append(txt.alias(name))
    return df.select(*out)


def _for_one_task(df: DataFrame) -> DataFrame:
    """``df``, computed in parallel, for one task to read. It is stored by
    column, a fraction of the bytes that a shuffle of the rows would take."""
    stored = new_run_dir(df.sparkSession, "csv_fields")
    df.write.option("compression", "zstd").parquet(stored)
    return df.sparkSession.read.schema(df.schema).parquet(stored).coalesce(1)


def land_month_csv(df: DataFrame, folder: str) -> None:
    """Write one month as a single gzipped CSV file with a header. gzip
    cannot be written in parallel, so one task writes the formatted rows (the
    formatting itself stays parallel)."""
    (
        _for_one_task(_csv_text(df))
        .write.mode("overwrite")
        .option("header", True)
        .option("compression", "gzip")
        .option("emptyValue", "")
        .csv(folder)
    )


def csv_month_load(spark: SparkSession, root: str, month: str = "2024-03") -> DataFrame:
    """Job: land one yellow month as a gzipped header CSV and read it back
    through an external table with the positional 18-column schema."""
    folder = new_run_dir(spark, "yellow_csv")
    land_month_csv(month_rows(spark, root, "yellow", month), folder)
    return external_csv_table(spark, new_table_name("yellow_csv_ext"), folder, YELLOW_CSV_SCHEMA)


# ---------------------------------------------------------------- file layout


def even_file_rewrite(spark: SparkSession, root: str, month: str = "2024-03", n: int = 4) -> DataFrame:
    """Job: rewrite one yellow month as exactly ``n`` near-even Parquet files
    and report the file count, rows written and mean file size in MiB."""
    folder = new_run_dir(spark, "even_files")
    write_repartitioned(month_rows(spark, root, "yellow", month), folder, n)
    row_count = count_rows(spark.read.parquet(folder)).first()[0]
    return file_size_stats(spark, folder).select(
        F.col("file_count").cast("bigint"), F.lit(row_count).cast("bigint").alias("row_count"), "mean_file_mib"
    )


PARTITIONED_COPY_DATE = "dropoff_date"


def partitioned_clustered_copy_to(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Write the yellow trips partitioned by drop-off date into ``folder`` and read the copy back."""
    yellow = read_table(spark, root, YELLOW)
    write_partitioned_clustered(yellow, folder, "tpep_dropoff_datetime", ["VendorID"], PARTITIONED_COPY_DATE)
    schema = StructType(yellow.schema.fields + [StructField(PARTITIONED_COPY_DATE, DateType())])
    return spark.read.schema(schema).parquet(folder)


def partitioned_clustered_copy(spark: SparkSession, root: str) -> DataFrame:
    """Job: copy the yellow trips partitioned by drop-off date and sorted by
    vendor within each date; returns the copy read back."""
    return partitioned_clustered_copy_to(spark, root, new_run_dir(spark, "yellow_by_dropoff"))


def vendors_in_range(trips: DataFrame, low: datetime, high: datetime,
                     partition_col: str | None = None) -> DataFrame:
    """Distinct vendors with a drop-off in ``[low, high]`` (both ends
    inclusive instants). On a copy partitioned by drop-off date, the matching
    date predicate lets the scan read only those partitions."""
    df = trips
    if partition_col:
        df = df.where(F.col(partition_col).between(F.lit(low.date()), F.lit(high.date())))
    return filter_between(df, "tpep_dropoff_datetime", low, high).select("VendorID").distinct()


def vendors_in_dropoff_range(spark: SparkSession, root: str, low: datetime = datetime(2024, 3, 1),
                             high: datetime = datetime(2024, 3, 15)) -> DataFrame:
    """Job: build the partitioned copy and list the distinct vendors with
    drop-offs in ``[low, high]``, reading only those dates' partitions."""
    copy = partitioned_clustered_copy(spark, root)
    return vendors_in_range(copy, low, high, PARTITIONED_COPY_DATE)


# ---------------------------------------------------------------- tables


def distinct_pickup_locations(spark: SparkSession, root: str) -> DataFrame:
    """Job: count rows and distinct pickup locations of the yellow data
    through an external table over the files and through a managed copy of it;
    the two must agree. ``COUNT(*)`` reads no data column."""
    ext = external_parquet_table(spark, new_table_name("yellow_ext"), table_path(root, YELLOW))
    managed = create_table_as(ext, new_table_name("yellow_copy"))

    def figures(t: DataFrame):
        return t.agg(F.count(F.lit(1)).alias("total_rows"),
                     F.count_distinct("PULocationID").alias("distinct_pickup_locations"))

    a, b = figures(ext).first(), figures(managed).first()
    if tuple(a) != tuple(b):
        raise AssertionError(f"external table {tuple(a)} and managed copy {tuple(b)} disagree")
    return figures(managed)


def monthly_table_row_counts(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Files and rows per service over the monthly files whose names match
    ``<service>_tripdata_<year>-%`` (``_`` matching any one character)."""
    frames = []
    for service, table in (("yellow", YELLOW), ("green", "green_trips")):
        df = read_table(spark, root, table).select("source_file").where(
            F.col("source_file").like(f"{service}_tripdata_{year}-%"))
        frames.append(df.withColumn("service", F.lit(service)))
    u = frames[0].unionByName(frames[1])
    return u.groupBy("service").agg(
        F.lit(year).cast("int").alias("year"),
        F.count_distinct("source_file").alias("files"),
        F.count(F.lit(1)).alias("row_count"),
    ).select("service", "year", "files", "row_count")


def load_payment_lookup(spark: SparkSession, root: str, table: str = "payment_lookup") -> DataFrame:
    """Job: load the payment seed typed, check id present and unique and
    name present, and only then replace the lookup table ``table``."""
    seed = load_seed(spark, table_path(root, PAYMENTS), PAYMENT_LOOKUP_SCHEMA)
    enforce(run_checks(spark, seed, [check_not_null("payment_type_id"), check_unique("payment_type_id"),
                                     check_not_null("payment_type_name")], layer="payment_lookup"))
    return create_table_as(seed, table, path=new_run_dir(spark, table))


# Reference SQL (DuckDB) over the raw tables.
_HASH_SQL = (
    "unhex(md5(coalesce(CAST(VendorID AS VARCHAR), '') || coalesce(CAST(tpep_pickup_datetime AS VARCHAR), '')"
    " || coalesce(CAST(tpep_dropoff_datetime AS VARCHAR), '') || coalesce(CAST(PULocationID AS VARCHAR), '')"
    " || coalesce(CAST(DOLocationID AS VARCHAR), '')))"
)
_YELLOW_COLS_SQL = ", ".join(YELLOW_TRIP_COLUMNS)

LOAD_TRIPS_AND_ZONES_SQL = f"""
SELECT {_YELLOW_COLS_SQL} FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-03.parquet'
"""

MONTHLY_MERGE_LOAD_SQL = f"""
SELECT {_HASH_SQL} AS unique_row_id, source_file AS filename, {_YELLOW_COLS_SQL}
FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-03.parquet'
"""

BACKFILL_MONTHS_SQL = f"""
WITH h AS (
  SELECT {_HASH_SQL} AS unique_row_id, source_file AS filename, {_YELLOW_COLS_SQL},
         regexp_extract(source_file, '_tripdata_([0-9]{{4}}-[0-9]{{2}})', 1) AS m
  FROM yellow_trips
  WHERE source_file IN ('yellow_tripdata_2024-01.parquet', 'yellow_tripdata_2024-02.parquet',
                        'yellow_tripdata_2024-03.parquet', 'yellow_tripdata_2024-04.parquet',
                        'yellow_tripdata_2024-05.parquet', 'yellow_tripdata_2024-06.parquet')
)
SELECT unique_row_id, filename, {_YELLOW_COLS_SQL}
FROM h WHERE m = (SELECT min(m) FROM h h2 WHERE h2.unique_row_id = h.unique_row_id)
"""

_WHOLE_TEXT = "CASE WHEN {c} = floor({c}) THEN CAST(CAST({c} AS BIGINT) AS VARCHAR) ELSE CAST({c} AS VARCHAR) END"

CSV_MONTH_LOAD_SQL = f"""
SELECT CAST(VendorID AS VARCHAR) AS VendorID,
       date_trunc('second', tpep_pickup_datetime) AS tpep_pickup_datetime,
       date_trunc('second', tpep_dropoff_datetime) AS tpep_dropoff_datetime,
       CAST(passenger_count AS BIGINT) AS passenger_count,
       CAST(trip_distance AS DECIMAL(38, 9)) AS trip_distance,
       {_WHOLE_TEXT.format(c='RatecodeID')} AS RatecodeID,
       store_and_fwd_flag, CAST(PULocationID AS VARCHAR) AS PULocationID,
       CAST(DOLocationID AS VARCHAR) AS DOLocationID, payment_type,
       CAST(fare_amount AS DECIMAL(38, 9)) AS fare_amount, CAST(extra AS DECIMAL(38, 9)) AS extra,
       CAST(mta_tax AS DECIMAL(38, 9)) AS mta_tax, CAST(tip_amount AS DECIMAL(38, 9)) AS tip_amount,
       CAST(tolls_amount AS DECIMAL(38, 9)) AS tolls_amount,
       CAST(improvement_surcharge AS DECIMAL(38, 9)) AS improvement_surcharge,
       CAST(total_amount AS DECIMAL(38, 9)) AS total_amount,
       CAST(congestion_surcharge AS DECIMAL(38, 9)) AS congestion_surcharge
FROM yellow_trips WHERE source_file = 'yellow_tripdata_2024-03.parquet'
"""

PARTITIONED_CLUSTERED_COPY_SQL = """
SELECT *, CAST(tpep_dropoff_datetime AS DATE) AS dropoff_date FROM yellow_trips
"""

VENDORS_IN_DROPOFF_RANGE_SQL = """
SELECT DISTINCT VendorID FROM yellow_trips
WHERE tpep_dropoff_datetime BETWEEN TIMESTAMP '2024-03-01 00:00:00' AND TIMESTAMP '2024-03-15 00:00:00'
"""

DISTINCT_PICKUP_LOCATIONS_SQL = """
SELECT count(*) AS total_rows, count(DISTINCT PULocationID) AS distinct_pickup_locations FROM yellow_trips
"""

MONTHLY_TABLE_ROW_COUNTS_SQL = """
SELECT service, CAST(2024 AS INTEGER) AS year, count(DISTINCT source_file) AS files, count(*) AS row_count
FROM (SELECT 'yellow' AS service, source_file FROM yellow_trips WHERE source_file LIKE 'yellow_tripdata_2024-%'
      UNION ALL
      SELECT 'green', source_file FROM green_trips WHERE source_file LIKE 'green_tripdata_2024-%') t
GROUP BY service
"""

LOAD_PAYMENT_LOOKUP_SQL = """
SELECT CAST(payment_type_id AS BIGINT) AS payment_type_id, payment_type_name FROM payment_types
"""

"""The bronze zone: all source rows as strings, with lineage columns. Each load is appended as its own partition."""

import uuid
from datetime import date, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.functions.dates import time_literal
from carelake.schemas import SOURCE_COLUMNS, STRING, TIMESTAMP, record
from carelake.sources import files
from carelake.sources.landing import (
    HeaderMismatch,
    folder_date_expr,
    resolve_source_headers,
)
from carelake.sources.table import PartitionedTable

LINEAGE_COLUMNS = {"_source_file": STRING, "_ingest_ts": TIMESTAMP, "_run_date": STRING}
# Partition by load ID, run date and the date the row was delivered.
_PARTITION_SPEC = {
    "_load": "_load",
    "_run_date": "_run_date",
    "_source_date": folder_date_expr("_source_file"),
}
# The run date recorded by a run that loads every landed date.
ALL_DATES = "all"
# Metadata log of Spark's streaming file sink; readers of such a table only see the files listed in it.
STREAM_LOG = "_spark_metadata"


def with_lineage(
    landing_df: DataFrame, run_date: date | None, ingest_ts: datetime
) -> DataFrame:
    """Add the ingestion timestamp and run date to rows from `scan_landing`, which already have `_source_file`."""
    return landing_df.selectExpr(
        "*",
        f"{time_literal(ingest_ts)} AS _ingest_ts",
        f"'{run_date or ALL_DATES}' AS _run_date",
    )


def with_source_date(rows: DataFrame) -> DataFrame:
    """Add the hidden `_source_date` column, from `ingest_date` if present and otherwise from the landing directory."""
    date_expr = (
        "string(ingest_date)"
        if "ingest_date" in rows.columns
        else _PARTITION_SPEC["_source_date"]
    )
    return rows.withColumn("_source_date", F.expr(date_expr)).drop("ingest_date")


def has_loads(spark: SparkSession, path: str) -> bool:
    """Return whether a batch or streaming job has appended any rows to the bronze table."""
    return bool(
        files.find(spark, f"{path}/_load=*/_run_date=*")
        or files.find(spark, f"{path}/_run_date=*")
    )


def get_bronze_table(spark: SparkSession, path: str, table: str) -> PartitionedTable:
    """Return a bronze table with its stored schema, or the declared source schema if it has no loads."""
    if has_loads(spark, path):
        return PartitionedTable(
            spark,
            path,
            spark.read.parquet(path).drop(*_PARTITION_SPEC).schema,
            _PARTITION_SPEC,
        )
    schema = record(
        **dict.fromkeys(SOURCE_COLUMNS[table], STRING),
        _source_file=STRING,
        _ingest_ts=TIMESTAMP,
    )
    return PartitionedTable(spark, path, schema, _PARTITION_SPEC)


def check_appendable(load: DataFrame, path: str) -> None:
    """Raise on a schema mismatch, or if the table is a streaming sink whose readers wouldn't see batch rows."""
    spark = load.sparkSession
    if files.exists(spark, f"{path}/{STREAM_LOG}"):
        raise ValueError(f"{path} is fed by a stream and takes no batch loads.")
    if has_loads(spark, path):
        existing_cols = spark.read.parquet(path).drop("_load", "_source_date").columns
        mismatched_cols = {name.lower() for name in existing_cols} ^ {
            name.lower() for name in load.columns
        }
        if mismatched_cols:
            raise HeaderMismatch(
                f"The load and {path} differ in {', '.join(sorted(mismatched_cols))}"
            )


def append_bronze(load: DataFrame, path: str, load_id: str | None = None) -> int:
    """Append a load, keeping all earlier loads, and return the row count observed during the write.

    Reusing a `load_id` overwrites that load's partition, so retries never duplicate rows.
    """
    observation = Observation()
    observed_df = with_source_date(load).observe(
        observation, F.expr("count(*) AS appended")
    )
    load_path = f"{path}/_load={load_id or uuid.uuid4()}"
    observed_df.write.options(**files.PARQUET_OPTIONS).parquet(
        load_path, "overwrite", ["_run_date", "_source_date"]
    )
    return observation.get["appended"]


def read_bronze(
    spark: SparkSession, path: str, table: str, where: str = "true"
) -> DataFrame:
    """Read a bronze table, returning its source columns followed by the lineage columns."""
    return (
        get_bronze_table(spark, path, table)
        .scan()
        .filter(where)
        .drop("_load", "_source_date")
    )


def get_latest_source_date(spark: SparkSession, zone_path: str) -> date | None:
    """Return the latest source date across all tables in a bronze zone, parsed from partition directory names."""
    partition_dirs = files.find(
        spark, f"{zone_path}/*/_load=*/_run_date=*/_source_date=*"
    )
    return max(
        (date.fromisoformat(path.rpartition("=")[2]) for path in partition_dirs),
        default=None,
    )


def bronze_to_raw(bronze_df: DataFrame, table: str) -> DataFrame:
    """Project a bronze scan to the cleaning step's input: source columns, `ingest_date`, `_ingest_ts` and `_load`.

    `ingest_date` comes from the source directory, so loads stay ordered even when a single run ingested them all.
    Filtering on it prunes partitions.
    """
    columns = [
        f"`{header}` AS {name}"
        for name, header in resolve_source_headers(table, bronze_df.columns).items()
    ]
    return bronze_df.selectExpr(
        *columns, "CAST(_source_date AS DATE) AS ingest_date", "_ingest_ts", "_load"
    )

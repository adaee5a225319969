"""Readers for raw source data: a Parquet archive of historical loads, or the current day's CSV exports."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.dates import date_literal
from carelake.functions.text import text_literal
from carelake.operators.joins import union_all
from carelake.schemas import RAW_SCHEMAS, SOURCE_TABLES, SUMMARY_LOG_SCHEMA
from carelake.session import run_concurrently
from carelake.sources.landing import CSV_READ_OPTIONS

# Source table name -> DataFrame of its string columns and `ingest_date`.
RawTables = Mapping[str, DataFrame]


def read_raw_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read all loads of one source table from `<data_dir>/raw_<table>.parquet`."""
    return spark.read.schema(RAW_SCHEMAS[table]).parquet(
        f"{data_dir}/raw_{table}.parquet"
    )


def read_archive(spark: SparkSession, data_dir: str) -> RawTables:
    """Read all loads of every source table."""
    return {table: read_raw_table(spark, data_dir, table) for table in SOURCE_TABLES}


def read_archived_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the log of previous executive summaries stored with the archive."""
    return spark.read.schema(SUMMARY_LOG_SCHEMA).parquet(
        f"{data_dir}/exec_summary.parquet"
    )


def read_exports(spark: SparkSession, export_dir: str, run_date: date) -> RawTables:
    """Read each `<export_dir>/<table>.csv` as the load for `run_date`. A wrong field count fails the job.

    A file is split across tasks unless it contains multiline values. These are detected up front by a parallel
    scan for lines with an odd number of quotes. Export such a table as a directory of many files.
    """

    def read_export(table: str) -> DataFrame:
        path = f"{export_dir}/{table}.csv"
        unbalanced_lines_df = spark.read.text(path).filter(
            """regexp_count(value, '"') % 2 = 1"""
        )
        df = spark.read.options(**CSV_READ_OPTIONS).csv(
            path, multiLine=not unbalanced_lines_df.isEmpty(), mode="FAILFAST"
        )
        return df.selectExpr("*", f"{date_literal(run_date)} AS ingest_date")

    return run_concurrently(spark, read_export, SOURCE_TABLES)


def get_load_dates_by_table(raw_tables: RawTables) -> dict[str, set[date]]:
    """Return the distinct load dates of each table. Collects at most one row per table and date."""
    tagged_dfs = [
        df.selectExpr(f"{text_literal(name)} AS name", "ingest_date")
        for name, df in raw_tables.items()
    ]
    dates_by_table = {name: set() for name in raw_tables}
    for name, load_date in union_all(*tagged_dfs).distinct().collect():
        dates_by_table[name].add(load_date)
    return dates_by_table


def load_dates(*delivered: DataFrame) -> list[date]:
    """Return the distinct load dates across the given DataFrames, in ascending order."""
    dates_df = union_all(*(df.select("ingest_date") for df in delivered)).distinct()
    return sorted(row.ingest_date for row in dates_df.collect())


def get_last_two_load_dates(
    *delivered: DataFrame, default: date
) -> tuple[date | None, date]:
    """Return the previous load date (or `None`) and the latest load date (or `default` if there are no rows)."""
    *_, previous_date, latest_date = [None, *(load_dates(*delivered) or [default])]
    return previous_date, latest_date


def filter_loaded_on(delivered: DataFrame, load_date: date) -> DataFrame:
    """Return the rows loaded on `load_date`."""
    return delivered.filter(f"ingest_date = {date_literal(load_date)}")


def filter_loaded_before(delivered: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the rows loaded before `cutoff_date`."""
    return delivered.filter(f"ingest_date < {date_literal(cutoff_date)}")

"""The landing zone: headered CSV under `<landing>/<table>/ingest_date=<date>/`, plain or gzipped."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from carelake.schemas import SOURCE_COLUMNS
from carelake.sources import files

# RFC 4180 quoting without whitespace trimming, so every value except the empty string survives a round trip.
_CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With enforceSchema disabled, Spark validates every file's header instead of mapping its columns by position.
CSV_READ_OPTIONS = {**_CSV_DIALECT, "multiLine": True, "enforceSchema": False}
# The FILTERED strategy skips short, coincidental matches between hex IDs, which cost more than they save.
_GZIP = {"compression": "gzip", "zlib.compress.strategy": "FILTERED"}
# Multiline CSV files aren't splittable, so keep each file small enough for one task.
CSV_WRITE_OPTIONS = {
    **_CSV_DIALECT,
    "emptyValue": "",
    "maxRecordsPerFile": 500_000,
    **_GZIP,
}
LANDED_FILE_GLOB = "*.{csv,csv.gz}"

# Per table: source system export header -> warehouse column name.
HEADER_ALIASES = {
    "patients": {"first": "first_name", "last": "last_name"},
    "encounters": {"start": "start_at", "stop": "stop_at"},
    "conditions": {"start": "start_at", "stop": "stop_at"},
    "providers": {"name": "provider_name"},
    "payers": {"name": "payer_name"},
}


class HeaderMismatch(ValueError):
    """Raised when source data is missing columns that its table requires."""


def get_landing_path(landing: str, table: str, run_date: date | None) -> str:
    """Return the partition path for `run_date`, or a glob pattern for all dates if it is `None`."""
    return f"{landing}/{table}/ingest_date={run_date or '*'}"


def folder_date_expr(file_path_col: str) -> str:
    """Return a SQL expression that extracts the yyyy-MM-dd partition value from a landed file's path."""
    return f"substring_index(substring_index({file_path_col}, '/ingest_date=', -1), '/', 1)"


def resolve_source_headers(table: str, headers: Sequence[str]) -> dict[str, str]:
    """Map each source column of a table to its CSV header, ignoring case and extra headers."""
    aliases = HEADER_ALIASES.get(table, {})
    headers_by_column = {
        aliases.get(header.lower(), header.lower()): header for header in headers
    }
    missing_columns = [
        column for column in SOURCE_COLUMNS[table] if column not in headers_by_column
    ]
    if missing_columns:
        raise HeaderMismatch(
            f"{table} was delivered without {', '.join(missing_columns)}"
        )
    return {column: headers_by_column[column] for column in SOURCE_COLUMNS[table]}


def land_snapshot(
    source_df: DataFrame, landing: str, table: str, run_date: date
) -> None:
    """Overwrite the `run_date` partition with `source_df`. Empty input produces a header-only file."""
    source_df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(
        get_landing_path(landing, table, run_date)
    )


def land_loads(raw_df: DataFrame, landing: str, table: str) -> None:
    """Overwrite every `ingest_date` partition present in `raw_df` in one pass, leaving other dates untouched."""
    writer = raw_df.write.mode("overwrite").options(
        **CSV_WRITE_OPTIONS, partitionOverwriteMode="dynamic"
    )
    writer.partitionBy("ingest_date").csv(f"{landing}/{table}")


def rewrite_landed(
    raw_df: DataFrame, landing: str, table: str, run_dates: Collection[date]
) -> None:
    """Like `land_loads`, for rows read from the `run_dates` partitions themselves. Emptied ones keep a header."""
    observation = Observation()
    land_loads(
        raw_df.observe(observation, F.expr("collect_set(string(ingest_date)) AS days")),
        landing,
        table,
    )
    written_dates = observation.get.get("days") or ()
    empty_df = raw_df.sparkSession.read.schema(raw_df.drop("ingest_date").schema).csv(
        []
    )
    for run_date in run_dates:
        if str(run_date) not in written_dates:
            land_snapshot(empty_df, landing, table, run_date)


def list_landed_dates(spark: SparkSession, landing: str, table: str) -> list[date]:
    """Return the dates for which a table has a landing partition."""
    partition_paths = files.find(spark, get_landing_path(landing, table, None))
    return [date.fromisoformat(path.rpartition("=")[2]) for path in partition_paths]


def scan_landing(
    spark: SparkSession, landing: str, table: str, run_date: date | None = None
) -> DataFrame:
    """Read the files for one run date, or all dates, as string columns named by header, plus `_source_file`.

    A missing partition or source column raises immediately. Inconsistent headers across files fail at scan time.
    """
    pattern = get_landing_path(landing, table, run_date)
    partition_paths = files.find(spark, pattern)
    if not partition_paths:
        raise FileNotFoundError(f"Nothing has landed at {pattern}")
    return _scan_folders(spark, table, partition_paths)


def scan_loads(
    spark: SparkSession, landing: str, table: str, run_dates: Collection[date]
) -> DataFrame:
    """Read the `run_dates` partitions as string columns plus `ingest_date`. All files must have the same header."""
    df = _scan_folders(
        spark,
        table,
        [get_landing_path(landing, table, run_date) for run_date in run_dates],
    )
    return df.selectExpr(
        "*", f"date({folder_date_expr('_source_file')}) AS ingest_date"
    ).drop("_source_file")


def _scan_folders(
    spark: SparkSession, table: str, partition_paths: list[str]
) -> DataFrame:
    reader = spark.read.options(
        **CSV_READ_OPTIONS, recursiveFileLookup=True, pathGlobFilter=LANDED_FILE_GLOB
    )
    df = reader.csv(partition_paths)
    resolve_source_headers(table, df.columns)
    return df.selectExpr("*", "_metadata.file_path AS _source_file")

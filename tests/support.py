"""Helpers for building small inputs and comparing results."""

import math
import os
from contextlib import redirect_stdout
from datetime import UTC, date, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from carelake.definitions import build_definition_sql
from carelake.schemas import RAW_SCHEMAS, SOURCE_TABLES, SUMMARY_LOG_SCHEMA

DAY_1 = date(2025, 1, 1)
DAY_2 = date(2025, 2, 1)
DAY_3 = date(2025, 3, 1)


def get_dataset_path(name: str) -> str:
    """Return the directory of a shared test dataset."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def at(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


def create_df(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema and a list of tuples."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def _create_raw_arrow_table(table: str, rows: list[dict]) -> pa.Table:
    assert all(set(row) <= set(RAW_SCHEMAS[table].names) for row in rows)
    return pa.Table.from_pylist(
        [{"ingest_date": DAY_1, **row} for row in rows],
        to_arrow_schema(RAW_SCHEMAS[table]),
    )


def delivered(spark: SparkSession, table: str, rows: list[dict]) -> DataFrame:
    """Create a raw source DataFrame. `ingest_date` defaults to `DAY_1`; other omitted columns are null."""
    return spark.createDataFrame(
        _create_raw_arrow_table(table, rows), RAW_SCHEMAS[table]
    )


def write_archive(folder, summaries=(), **tables: list[dict]) -> str:
    """Write a Parquet archive of the raw tables and summary log. Omitted tables are written empty."""
    for table in SOURCE_TABLES:
        pq.write_table(
            _create_raw_arrow_table(table, tables.get(table, [])),
            f"{folder}/raw_{table}.parquet",
        )
    summary_log = pa.Table.from_pylist(
        list(summaries), to_arrow_schema(SUMMARY_LOG_SCHEMA)
    )
    pq.write_table(summary_log, f"{folder}/exec_summary.parquet")
    return str(folder)


def encounter(id, patient, start, stop=None, kind="inpatient", **columns) -> dict:
    """Build a raw encounter row."""
    return {
        "id": id,
        "patient": patient,
        "start_at": start,
        "stop_at": stop,
        "encounterclass": kind,
        **columns,
    }


def blank_as_null(columns: list[str]) -> list[str]:
    """Return SQL expressions that convert empty strings to null, as a landing zone round trip does."""
    return [f"nullif({column}, '')" for column in columns]


def _to_tuples(table: pa.Table) -> list[tuple]:
    normalized_columns = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in normalized_columns)))


def _sort_key(row: tuple) -> list:
    return [
        (
            value is not None,
            float(f"{value:.9g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def collect_ordered(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples with UTC timestamps, preserving the DataFrame's order."""
    return _to_tuples((df.selectExpr(*columns) if columns else df).toArrow())


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first."""
    return sorted(collect_ordered(df, *columns), key=_sort_key)


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        for a, b in zip(actual_row, expected_row, strict=True):
            both_float = isinstance(a, float) and isinstance(b, float)
            is_equal = (
                math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-9)
                if both_float
                else a == b
            )
            assert is_equal, f"{actual_row} instead of {expected_row}"


def run_duckdb_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a SQL query with DuckDB on the Parquet tables in `data_dir`."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {file.stem} AS SELECT * FROM '{file}'")
        return connection.sql(sql).to_arrow_table()


def get_reference_rows(name: str, data_dir: str, landed: bool = False) -> list[dict]:
    """Run the named reference SQL definition and return its rows."""
    return run_duckdb_sql(build_definition_sql(name, landed), data_dir).to_pylist()


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the DataFrame has the same columns, types and rows as the DuckDB query result."""
    actual = df.toArrow()
    expected = run_duckdb_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} instead of {_get_column_types(expected)}"
    assert_same_rows(_to_tuples(actual), _to_tuples(expected))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan printed by `explain`. After an action, this is the executed plan."""
    with redirect_stdout(StringIO()) as output:
        df.explain()
    return output.getvalue()

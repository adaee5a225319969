"""Table statistics computed by reading back the data stored in a lake."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.amounts import total
from carelake.functions.dates import date_literal
from carelake.operators.grouping import aggregate, create_literal_df
from carelake.operators.joins import union_all
from carelake.schemas import SOURCE_TABLES
from carelake.session import run_concurrently
from carelake.sources.bronze import LINEAGE_COLUMNS
from carelake.sources.lake import Lake
from carelake.sources.landing import folder_date_expr, scan_landing

# (zone, table name) -> row count
RowCounts = dict[tuple[str, str], int]
# Candidate amount and count columns for a table's two control totals. The first one present in each group is used.
_CONTROL_COLUMNS = (
    ("total_claim_cost", "total_cost", "base_cost"),
    ("readmitted_30d", "readmissions", "patients"),
)


def _data_columns(rows: DataFrame) -> list[str]:
    return [f"`{column}`" for column in rows.columns if column not in LINEAGE_COLUMNS]


def _null_count_expr(rows: DataFrame) -> str:
    return " + ".join(
        f"CAST({column} IS NULL AS BIGINT)" for column in _data_columns(rows)
    )


def describe_landing(lake: Lake, run_dates: Sequence[date]) -> DataFrame:
    """Count rows, nulls and characters per landing directory. Dates in `run_dates` are included even if empty."""
    spark = lake.spark

    def compute_row_metrics(table: str) -> DataFrame:
        rows = scan_landing(spark, lake.path("landing"), table)
        return rows.selectExpr(
            f"'{table}' AS table_name",
            f"CAST({folder_date_expr('_source_file')} AS DATE) AS ingest_date",
            "1L AS lines",
            f"{_null_count_expr(rows)} AS nulls",
            f"bigint(char_length(concat_ws('', {', '.join(_data_columns(rows))}))) AS characters",
        )

    zero_counts = [(table, 0, 0, 0) for table in SOURCE_TABLES]
    default_metrics = create_literal_df(
        spark, ["table_name", "lines", "nulls", "characters"], zero_counts
    ).selectExpr(
        "*",
        f"explode(CAST(array({', '.join(map(date_literal, run_dates))}) AS ARRAY<DATE>)) AS ingest_date",
    )
    metrics_by_table = run_concurrently(
        spark, compute_row_metrics, SOURCE_TABLES if run_dates else ()
    )
    return aggregate(
        union_all(default_metrics, *metrics_by_table.values()),
        ["table_name", "ingest_date"],
        row_count="sum(lines)",
        null_cells="sum(nulls)",
        char_count="sum(characters)",
    )


def describe_bronze(lake: Lake) -> DataFrame:
    """Count total and distinct rows per bronze table, source directory and run."""

    def count_rows_per_load(table: str) -> DataFrame:
        rows = lake.read_table("bronze", table)
        lineage_exprs = [
            f"CAST({folder_date_expr('_source_file')} AS DATE) AS source_date",
            "_run_date AS run_date",
            "_ingest_ts AS ingest_ts",
        ]
        distinct_count_expr = (
            f"count(DISTINCT struct({', '.join(_data_columns(rows))}))"
        )
        load_counts = aggregate(
            rows, lineage_exprs, row_count="count(*)", distinct_rows=distinct_count_expr
        )
        return load_counts.selectExpr(f"'{table}' AS table_name", "*")

    return union_all(
        *run_concurrently(lake.spark, count_rows_per_load, SOURCE_TABLES).values()
    )


def describe_tables(lake: Lake, zone: str, table_names: Iterable[str]) -> DataFrame:
    """Count the rows and null values in each of the given tables in a zone."""

    def describe_table(name: str) -> DataFrame:
        rows = lake.read_table(zone, name)
        return rows.selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS row_count",
            f"coalesce(sum({_null_count_expr(rows)}), 0) AS null_cells",
        )

    return union_all(*map(describe_table, table_names))


def _sum_per_table(
    lake: Lake,
    tables_by_zone: Mapping[str, Iterable[str]],
    build_row_expr: Callable[[DataFrame], str],
) -> RowCounts:
    def sum_table(table_key: tuple[str, str]) -> int:
        zone, name = table_key
        if not lake.has_table(zone, name):
            return 0
        rows = (
            scan_landing(lake.spark, lake.path(zone), name)
            if zone == "landing"
            else lake.read_table(zone, name)
        )
        return rows.selectExpr(f"coalesce(sum({build_row_expr(rows)}), 0)").first()[0]

    return run_concurrently(
        lake.spark,
        sum_table,
        [(zone, name) for zone, names in tables_by_zone.items() for name in names],
    )


def count_rows(lake: Lake, tables_by_zone: Mapping[str, Iterable[str]]) -> RowCounts:
    """Return the current row count of each table, or 0 if the table doesn't exist."""
    return _sum_per_table(lake, tables_by_zone, lambda rows: "1")


def count_null_cells(
    lake: Lake, tables_by_zone: Mapping[str, Iterable[str]]
) -> RowCounts:
    """Return the current number of null values in each table."""
    return _sum_per_table(lake, tables_by_zone, _null_count_expr)


def row_hashes(rows: DataFrame) -> DataFrame:
    """Compute a `hash` of each row's values for change detection.

    The hash is 96 bits. Change counts can be wrong only if an added and a removed row in the same table collide.
    """
    column_exprs = [
        f"unix_micros({name})" if dtype == "timestamp" else name
        for name, dtype in rows.dtypes
    ]
    return rows.selectExpr(
        f"unhex(left(sha2(to_json(struct({', '.join(column_exprs)})), 256), 24)) AS hash"
    )


def describe_changes(
    lake: Lake, previous_hashes: Mapping[tuple[str, str], DataFrame]
) -> DataFrame:
    """Compare tables against their previous `row_hashes`.

    Returns the row counts before and after, the number of rows added and removed, and control totals.
    """

    def build_diff_input(zone: str, name: str) -> DataFrame:
        rows = lake.read_table(zone, name)
        cost_column, count_column = (
            next((c for c in candidates if c in rows.columns), "NULL")
            for candidates in _CONTROL_COLUMNS
        )
        combined = union_all(
            previous_hashes[zone, name].selectExpr("hash", "1L AS was"),
            row_hashes(rows).selectExpr("hash", "1L AS now"),
            rows.selectExpr(
                f"{total(f'double({cost_column})')} AS cost",
                f"sum(bigint({count_column})) AS count",
            ),
        )
        return combined.selectExpr(f"'{zone}' AS zone", f"'{name}' AS table_name", "*")

    hash_counts = aggregate(
        union_all(*(build_diff_input(*table_key) for table_key in previous_hashes)),
        ["zone", "table_name", "hash"],
        was="count(was)",
        now="count(now)",
        cost="max(cost)",
        count="max(count)",
    )
    return aggregate(
        hash_counts,
        ["zone", "table_name"],
        rows_before="sum(was)",
        rows_after="sum(now)",
        rows_added="sum(greatest(now - was, 0))",
        rows_removed="sum(greatest(was - now, 0))",
        cost_sum="max(cost)",
        count_sum="max(count)",
    )


def compare_counts(spark: SparkSession, **snapshots: RowCounts) -> DataFrame:
    """Combine count snapshots of the same tables into a DataFrame with one column per keyword argument."""
    table_keys = next(iter(snapshots.values()))
    rows = [
        (*table_key, *(counts[table_key] for counts in snapshots.values()))
        for table_key in table_keys
    ]
    return create_literal_df(spark, ["zone", "table_name", *snapshots], rows)

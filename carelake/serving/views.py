"""Expose gold tables as SQL views in the current session's catalog."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.text import text_literal
from carelake.operators.joins import union_all
from carelake.schemas import GOLD_SCHEMAS
from carelake.session import run_concurrently
from carelake.sources.lake import Lake

SCHEMA = "gold"


def register_gold_views(
    lake: Lake, tables: Iterable[str] = tuple(GOLD_SCHEMAS)
) -> None:
    """Create or replace a `gold.<table>` view over each stored table. This is idempotent.

    A view lists its directory on every query, so it picks up new rows and columns when a table is replaced.
    """
    spark = lake.spark
    spark.sql(
        f"CREATE SCHEMA IF NOT EXISTS {SCHEMA} LOCATION {text_literal(lake.path('catalog'))}"
    )

    def create_view(table: str) -> None:
        escaped_path = lake.path("gold", table).replace("`", "``")
        gold_table = lake.table("gold", table)
        columns = (
            f"* EXCEPT ({', '.join(gold_table.layout)})"
            if gold_table.partitions()
            else "*"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {SCHEMA}.{table} WITH SCHEMA EVOLUTION AS SELECT {columns} FROM parquet.`{escaped_path}`"
        )

    run_concurrently(spark, create_view, tables)


def describe_gold_views(
    spark: SparkSession, tables: Iterable[str] = tuple(GOLD_SCHEMAS)
) -> DataFrame:
    """Query the views and return one row per view with its sorted column names and row count."""

    def describe_view(table: str) -> DataFrame:
        view = spark.sql(f"SELECT * FROM {SCHEMA}.{table}")
        columns = ",".join(sorted(column.lower() for column in view.columns))
        return view.selectExpr(
            f"'{SCHEMA}.{table}' AS view_name",
            f"{text_literal(columns)} AS column_names",
            "count(*) AS row_count",
        )

    return union_all(*run_concurrently(spark, describe_view, tables).values())

"""Helpers for aggregations and top-N queries."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carelake.functions.text import text_literal


def aggregate(df: DataFrame, by: Sequence[str], /, **measures: str) -> DataFrame:
    """Group by the expressions in `by` (none for a grand total) and compute the named aggregates."""
    columns = [F.expr(f"{sql} AS `{name}`") for name, sql in measures.items()]
    return df.groupBy(*map(F.expr, by)).agg(*columns)


def create_literal_df(
    spark: SparkSession, columns: Sequence[str], rows: Iterable[Sequence[str | int]]
) -> DataFrame:
    """Create a small DataFrame of string and integer literals inlined in the plan, e.g. defaults for empty groups."""
    tuples = [
        ", ".join(text_literal(v) if isinstance(v, str) else f"{v}L" for v in row)
        for row in rows
    ]
    return spark.sql(f"VALUES ({'), ('.join(tuples)})").toDF(*columns)


def get_top_n(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Return the first `n` rows sorted by `order`, numbered from 1 in a leading `position` column.

    Each task keeps only its local top `n` rows, which avoids a full sort and limits the window to `n` rows.
    """
    position = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).select(position.alias("position"), "*")

"""Exact ranks and medians, without sorting a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carelake.operators.grouping import aggregate
from carelake.operators.joins import union_all

# Log-scale buckets are about 0.4% wide, so values up to a billion need under 6,000 buckets, for any row count.
BUCKETS_PER_LOG_UNIT = 256


def compute_rank_ranges(
    df: DataFrame, value_col: str, by: Sequence[str] = (), descending: bool = False
) -> DataFrame:
    """Return the rank range of each distinct non-null number in `value_col`, per group.

    The columns are `by`, `value_col`, `first_rank`, `last_rank` and `group_size`. Duplicates are counted first,
    so ties add no sorting cost. Values are then ranked within narrow buckets, with one header row per bucket
    supplying its rank offset and the group size.
    """
    direction = "DESC" if descending else "ASC"
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    bucket_expr = f"CAST(sign({value_col}) * log1p(abs({value_col})) * {BUCKETS_PER_LOG_UNIT} AS INT) AS _band"
    value_counts = aggregate(
        df.filter(f"{value_col} IS NOT NULL"), [*by, value_col], _copies="count(*)"
    )
    bucketed = value_counts.selectExpr("*", bucket_expr)
    bucket_offsets = aggregate(
        bucketed, [*by, "_band"], _rows="sum(_copies)"
    ).selectExpr(
        *by,
        "_band",
        f"sum(_rows) OVER ({partition_clause} ORDER BY _band {direction}) - _rows AS _copies",
        f"sum(_rows) OVER ({partition_clause}) AS _group_size",
    )
    bucket_window = f"""OVER (PARTITION BY {", ".join([*by, "_band"])}
                        ORDER BY {value_col} {direction} NULLS FIRST ROWS UNBOUNDED PRECEDING)"""
    return (
        union_all(bucketed, bucket_offsets)
        .selectExpr(
            *by,
            value_col,
            f"sum(_copies) {bucket_window} - _copies + 1 AS first_rank",
            f"sum(_copies) {bucket_window} AS last_rank",
            f"max(_group_size) {bucket_window} AS group_size",
        )
        .filter(f"{value_col} IS NOT NULL")
    )


def exact_median(
    df: DataFrame, value_col: str, by: Sequence[str], output_col: str
) -> DataFrame:
    """Return the median of each group's non-null values, averaging the middle two when the count is even."""
    middle = compute_rank_ranges(df, value_col, by).filter(
        "first_rank <= group_size DIV 2 + 1 AND last_rank >= (group_size + 1) DIV 2"
    )
    return aggregate(
        middle, by, **{output_col: f"(min({value_col}) + max({value_col})) / 2"}
    )

"""Deterministic deduplication by key, independent of input row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carelake.operators.grouping import aggregate
from carelake.operators.sieve import key_hash_expr, split_by_bloom_filter


def precedence(
    columns: Sequence[str], keys: Sequence[str], order_by: Sequence[str]
) -> str:
    """Return a struct expression that ranks a key's rows by `order_by`, then the other columns. Nulls rank lowest."""
    tiebreakers = [
        column for column in columns if column not in keys and column not in order_by
    ]
    return f"struct({', '.join([*order_by, *tiebreakers])})"


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    few_repeats: bool = False,
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest `precedence`. Null is treated as a regular key value.

    This uses an aggregation, so each task shuffles at most one row per key, regardless of the number of duplicates.
    Use `few_repeats` for wide stored rows with string or integer keys: key hashes are counted first, so rows with
    a unique key can skip the shuffle. This scans `df` three times and returns the same rows.
    """
    if few_repeats:
        duplicate_hashes = aggregate(
            df, [f"{key_hash_expr(keys)} AS hash"], copies="count(*)"
        ).filter("copies > 1")
        candidates, unique_rows = split_by_bloom_filter(
            df, keys, duplicate_hashes.select("hash")
        )
        return unique_rows.union(latest_per_key(candidates, keys, order_by))
    columns = df.columns
    latest = aggregate(df, keys, _winner=f"max({precedence(columns, keys, order_by)})")
    return latest.selectExpr(
        *(name if name in keys else f"_winner.{name}" for name in columns)
    )


def mark_latest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], flag_col: str
) -> DataFrame:
    """Keep all rows, and set `flag_col` on exactly one copy of the row that `latest_per_key` keeps.

    A key's rows are first ranked within each input partition, and only the top rows are then ranked across
    partitions. No window is larger than an input partition or the number of partitions.
    """
    columns = df.columns
    key_list = ", ".join(keys)
    order_clause = f"ORDER BY {precedence(columns, keys, order_by)} DESC"
    return (
        df.selectExpr("*", "spark_partition_id() AS _origin")
        .selectExpr(
            "*",
            f"row_number() OVER (PARTITION BY {key_list}, _origin {order_clause}) = 1 AS _finalist",
        )
        .selectExpr(
            *columns,
            f"""_finalist AND 1 = row_number() OVER (
                PARTITION BY {key_list}, IF(_finalist, -1, _origin) {order_clause}) AS {flag_col}""",
        )
    )

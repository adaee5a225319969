"""Joins that tolerate key skew on the larger side."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.sieve import key_hash_expr, split_by_bloom_filter


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    condition: str = "true",
) -> DataFrame:
    """Join `rows` to `lookup_df` on a string or integer `key` and an optional extra `condition`.

    Null keys never match. Spark broadcasts `lookup_df` only if its measured size is small. Otherwise adaptive
    query execution splits skewed partitions across tasks, but only if the join reads both sides directly
    from a shuffle and no downstream operator depends on its partitioning. Casting the join keys to
    binary ensures both, since no adjacent aggregate or window is partitioned that way.
    """
    key_condition = f"binary(string({key})) = binary(string(_lookup_key))"
    join_condition = F.expr(f"{key_condition} AND ({condition})")
    return rows.join(
        lookup_df.withColumnRenamed(key, "_lookup_key"), join_condition, how
    ).drop("_lookup_key")


def matching(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the null-safe left semi join of `rows` with `others` on string or integer `keys`.

    `others` should have no hot keys. A Bloom filter drops most non-matching rows before the shuffle.
    """
    candidates, _ = split_by_bloom_filter(
        rows, keys, others.selectExpr(key_hash_expr(keys))
    )
    return _filter_by_keys(candidates, others, keys, "left_semi")


def not_matching(rows: DataFrame, others: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the `rows` that `matching` excludes (left anti join). Scans `rows` twice; most skip the shuffle."""
    candidates, unmatched = split_by_bloom_filter(
        rows, keys, others.selectExpr(key_hash_expr(keys))
    )
    return unmatched.union(_filter_by_keys(candidates, others, keys, "left_anti"))


def _filter_by_keys(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    other_keys = others.selectExpr(*(f"{key} AS _other_{key}" for key in keys))
    return rows.join(
        other_keys, F.expr(" AND ".join(f"{key} <=> _other_{key}" for key in keys)), how
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )

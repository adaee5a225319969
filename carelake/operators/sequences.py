"""Skew-tolerant ordered computations per key.

A plain window sends all rows of a key to one task. These operators instead sort a sample by key and order, and use
it as the boundaries of *range buckets*. Buckets are similar in size for any distribution, even if all rows share
one key and timestamp. The sample only determines the boundaries; every row is processed.

In all operators, the `order` columns must uniquely identify a row within its key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.grouping import aggregate
from carelake.operators.joins import union_all

RANGE_BUCKETS_PER_PARTITION = 8
MAX_RANGE_BUCKETS = 4096
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _over_clause(
    partition_by: Sequence[str], order: Sequence[str], frame: str = ""
) -> str:
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(order)} {frame})"


def _with_range_buckets(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_expr: str = "0"
) -> DataFrame:
    """Add `_span` (the bucket ID) and `_beyond` (`value_expr` of the next bucket's first row, if its key matches)."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = min(RANGE_BUCKETS_PER_PARTITION * num_partitions, MAX_RANGE_BUCKETS)
    sort_key = f"struct(struct({', '.join(keys)}) AS owner, {', '.join(order)})"
    sample = (
        df.selectExpr(f"{sort_key} AS place", f"{value_expr} AS value")
        .orderBy(F.xxhash64("place"), "place")
        .limit(sample_size)
    )
    boundaries = sample.selectExpr(
        "sort_array(collect_list(struct(place, value)))"
    ).scalar()

    step_sizes = ", ".join(
        str(2**power) for power in reversed(range(sample_size.bit_length()))
    )
    binary_search = f"""aggregate(
        array({step_sizes}), 0,
        (passed, step) -> IF(get(cuts, passed + step - 1).place <= {sort_key}, passed + step, passed),
        passed -> struct(passed AS _span,
            IF(get(cuts, passed).place.owner = {sort_key}.owner, get(cuts, passed).value, NULL) AS _beyond))"""
    bucketed = df.withColumn("_cuts", boundaries).withColumn(
        "_found", F.expr(f"transform(array(_cuts), cuts -> {binary_search})[0]")
    )
    return bucketed.select("*", "_found.*").drop("_cuts", "_found")


def with_next_row(
    df: DataFrame,
    output_col: str,
    columns: Sequence[str],
    *,
    keys: Sequence[str],
    order: Sequence[str],
) -> DataFrame:
    """Add the struct `output_col` with `columns` of the key's next row, or null on its last row.

    A bucket's last row is followed by a sampled boundary row available to every task, so one shuffle is enough.
    """
    value_expr = f"struct({', '.join(columns)})"
    next_row_expr = f"coalesce(lead({value_expr}) {_over_clause([*keys, '_span'], order)}, _beyond) AS {output_col}"
    return _with_range_buckets(df, keys, order, value_expr).selectExpr(
        "* EXCEPT (_span, _beyond)", next_row_expr
    )


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: str,
    value_expr: str,
    *,
    keys: Sequence[str],
    order: Sequence[str],
    descending: bool = False,
    inclusive: bool = True,
) -> DataFrame:
    """Add the running `sum`, `min` or `max` of `value_expr` per key, including the current row if `inclusive`.

    With `descending`, aggregation starts from the key's last row. Each bucket is pre-aggregated to one value per key
    before the shuffle, and the aggregate of all preceding buckets is added to each bucket as a seed row.
    """
    direction = "DESC" if descending else "ASC"
    bucketed = _with_range_buckets(df, keys, order).selectExpr(
        "* EXCEPT (_beyond)", f"{value_expr} AS _value", "false AS _seed"
    )
    prior_buckets_window = _over_clause(
        keys, [f"_span {direction}"], _PRECEDING_ROWS_FRAME
    )
    seeds = (
        aggregate(bucketed, [*keys, "_span"], _total=f"{agg_func}(_value)")
        .selectExpr(
            *keys,
            "_span",
            f"{agg_func}(_total) {prior_buckets_window} AS _value",
            "true AS _seed",
        )
        .filter("_value IS NOT NULL")
    )
    seed_first_order = ["_seed DESC", *(f"{column} {direction}" for column in order)]
    running_window = _over_clause(
        [*keys, "_span"],
        seed_first_order,
        "ROWS UNBOUNDED PRECEDING" if inclusive else _PRECEDING_ROWS_FRAME,
    )
    return (
        union_all(bucketed, seeds)
        .selectExpr("*", f"{agg_func}(_value) {running_window} AS {output_col}")
        .filter("NOT _seed")
        .drop("_span", "_value", "_seed")
    )


def merge_runs(
    df: DataFrame,
    aggregations: Mapping[str, str],
    *,
    keys: Sequence[str],
    order: Sequence[str],
    closes: str,
) -> DataFrame:
    """Aggregate each run of a key's consecutive rows into one row. A run ends on a row where `closes` is true.

    `aggregations` maps each output column to an aggregate of that column that can be reapplied to partial results.
    Runs are first aggregated within each bucket. Only a bucket's first run and an unclosed last run can cross
    its boundaries, so only those are merged across buckets.
    """

    def aggregate_runs(
        input_df: DataFrame, partition_by: Sequence[str], **extra_aggregations: str
    ) -> DataFrame:
        numbered = input_df.selectExpr(
            "*",
            f"count_if(_closes) {_over_clause(partition_by, ['_first'], _PRECEDING_ROWS_FRAME)} AS _run",
        )
        return aggregate(
            numbered, [*partition_by, "_run"], **aggregations, **extra_aggregations
        )

    sort_key = f"struct({', '.join(order)}) AS _first"
    bucketed = _with_range_buckets(df, keys, order).selectExpr(
        "*", sort_key, f"{closes} AS _closes"
    )
    partial_runs = (
        aggregate_runs(
            bucketed, [*keys, "_span"], _first="min(_first)", _closes="bool_or(_closes)"
        )
        .selectExpr("*", "_run > 0 AND _closes IS TRUE AS _inner")
        .selectExpr("* EXCEPT (_run)", "IF(_inner, _span, NULL) AS _home")
    )
    return aggregate_runs(partial_runs, [*keys, "_inner", "_home"]).selectExpr(
        *keys, *aggregations
    )

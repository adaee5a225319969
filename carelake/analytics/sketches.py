"""Approximate aggregations using bounded-size sketches. Only the sketches are shuffled, not the input rows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from carelake.functions.dates import utc_month, utc_year
from carelake.operators.grouping import aggregate
from carelake.operators.quality import drop_null_rows

# 2^14 HyperLogLog registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_LOG2_SIZE = 14
# The relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
ENCOUNTER_KEYS = ("patient", "provider", "organization", "payer")


def monthly_patient_sketches(fact: DataFrame) -> DataFrame:
    """Compute the encounter count and a mergeable HyperLogLog patient sketch per class and start month."""
    return aggregate(
        fact,
        ["encounter_class", f"{utc_month('start_ts')} AS month"],
        encounters="count(*)",
        patient_sketch=f"hll_sketch_agg(patient_id, {SKETCH_LOG2_SIZE})",
    )


def roll_up_patient_sketches(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct patients per class by month, by year and overall (`all`)."""
    period_expr = (
        "explode(array(month, substring_index(month, '-', 1), 'all')) AS period"
    )
    return aggregate(
        sketches.selectExpr("*", period_expr),
        ["encounter_class", "period"],
        encounters="sum(encounters)",
        approx_patients="hll_sketch_estimate(hll_union_agg(patient_sketch))",
    )


def approx_claim_quantiles(
    fact: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate claim cost percentiles per start year and class. Results are observed values, not interpolated."""
    fractions = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    group_quantiles = aggregate(
        drop_null_rows(fact, ["total_claim_cost"]),
        [f"{utc_year('start_ts')} AS year", "encounter_class"],
        claims="count(*)",
        quantiles=f"approx_percentile(total_claim_cost, array({fractions}), {QUANTILE_ACCURACY})",
    )
    return group_quantiles.selectExpr(
        "*",
        f"posexplode(array({', '.join(map(str, percentiles))})) AS (index, percentile)",
    ).selectExpr(
        "year",
        "encounter_class",
        "percentile",
        "claims",
        "quantiles[index] AS claim_cost",
    )


def approx_busiest_keys(
    rows: DataFrame, columns: Sequence[str] = ENCOUNTER_KEYS, min_share: float = 0.005
) -> DataFrame:
    """Find each column's hot keys (non-null values in at least `min_share` of rows) in a single scan.

    The estimation error is under 10% of `min_share`, so keys below 80% of that threshold are never returned.
    """
    cutoff = 0.9 * min_share
    # The sketch's count error is at most 3.5 * total_rows / max_tracked.
    max_tracked = math.ceil(50 / min_share)
    top_k_args = ", ".join(
        f"'{name}', approx_top_k({name}, {math.ceil(2 / min_share)}, {max_tracked})"
        for name in columns
    )
    return (
        aggregate(rows, [], total_rows="count(*)", busiest=f"map({top_k_args})")
        .selectExpr("total_rows", "explode(busiest) AS (column_name, candidates)")
        .selectExpr(
            "column_name",
            "inline(candidates) AS (key_value, approx_rows)",
            "total_rows",
        )
        .filter(f"key_value IS NOT NULL AND approx_rows >= {cutoff}D * total_rows")
    )

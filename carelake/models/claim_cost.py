"""Predict an encounter's claim cost as its base cost plus the median surcharge of its peer group.

Claim costs are long-tailed and the goal is to detect that tail, so the model uses medians, which are robust to
outliers. Encounters are peers if they share a class and a length-of-stay band. Sparse bands are shrunk toward
their class, and unseen classes fall back to the median over all encounters.
"""

from datetime import date

from pyspark.sql import DataFrame

from carelake.functions.dates import start_of_day, time_literal
from carelake.operators.grouping import aggregate
from carelake.operators.joins import lookup_join
from carelake.sources.scratch import materialize

BANDS_PER_DOUBLING = 3
# Longer stays are assumed to be data entry errors, and their length is treated as unknown.
MAX_PLAUSIBLE_DAYS = 180
# Shrinkage prior: a band's own median gets a weight of 0.5 at this many claims.
BAND_PRIOR_CLAIMS = 1
# An encounter's peer group levels, from coarsest to finest.
_PEER_GROUP_LEVELS = ("overall", "kind", "band")


def _with_peer_groups(claims: DataFrame) -> DataFrame:
    band_expr = f"""IF(length_of_stay_days BETWEEN 0 AND {MAX_PLAUSIBLE_DAYS},
                  floor(log2(1 + length_of_stay_days) * {BANDS_PER_DOUBLING}), -1)"""
    class_expr = "coalesce(trim(encounter_class), '')"
    return claims.selectExpr(
        "*",
        "'all' AS overall",
        f"'class ' || {class_expr} AS kind",
        f"concat('band ', {band_expr}, ' ', {class_expr}) AS band",
    )


def fit_claim_baselines(training_claims: DataFrame) -> DataFrame:
    """Compute the claim count, median base cost and median surcharge of each peer group."""
    return aggregate(
        _with_peer_groups(training_claims).selectExpr(
            "*", f"explode(array({', '.join(_PEER_GROUP_LEVELS)})) AS peer_group"
        ),
        ["peer_group"],
        claims="count(base_cost)",
        base="approx_percentile(base_cost, 0.5)",
        surcharge="approx_percentile(total_claim_cost - base_cost, 0.5)",
    )


def predict_claim_costs(encounters: DataFrame, baselines: DataFrame) -> DataFrame:
    """Add `expected_cost`, computed without using the encounter's own claim cost.

    The three baseline levels are combined per band and materialized, so encounters join to one table of known size.
    """
    with_groups = _with_peer_groups(encounters)
    baselines = materialize(baselines)
    bands = materialize(with_groups.select(*_PEER_GROUP_LEVELS).distinct())
    for level in _PEER_GROUP_LEVELS:
        level_baselines = baselines.selectExpr(
            f"peer_group AS {level}", f"struct(claims, base, surcharge) AS {level}_norm"
        )
        bands = lookup_join(bands, level_baselines, level)
    with_baselines = lookup_join(
        with_groups, materialize(bands.drop("overall", "kind")), "band"
    )
    base_cost = "coalesce(base_cost, kind_norm.base, overall_norm.base, 0)"
    prior_surcharge = "coalesce(kind_norm.surcharge, overall_norm.surcharge, 0)"
    band_weight = f"band_norm.claims / (band_norm.claims + {BAND_PRIOR_CLAIMS})"
    expected_cost = f"greatest({base_cost} + {prior_surcharge} + coalesce({band_weight} * (band_norm.surcharge - {prior_surcharge}), 0), 0)"
    return with_baselines.selectExpr(
        *encounters.columns, f"{expected_cost} AS expected_cost"
    )


def claim_excess(fact: DataFrame, cutoff: date) -> DataFrame:
    """Fit on claims that start before `cutoff`, and compare each later claim with its expected cost.

    Negative claims are reversals and are excluded from both training and scoring.
    """
    claims = fact.filter("total_claim_cost >= 0")
    cutoff_ts = time_literal(start_of_day(cutoff))
    baselines = fit_claim_baselines(claims.filter(f"start_ts < {cutoff_ts}"))
    return predict_claim_costs(
        claims.filter(f"start_ts >= {cutoff_ts}"), baselines
    ).selectExpr(
        "encounter_id",
        "encounter_class",
        "total_claim_cost",
        "expected_cost",
        "total_claim_cost - expected_cost AS excess",
    )

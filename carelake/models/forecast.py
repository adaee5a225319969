"""Forecast next year's encounters per class and month as a growth trend times a seasonal share."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carelake.operators.grouping import aggregate, create_literal_df
from carelake.operators.joins import union_all
from carelake.plans.gold import filter_by_class

PLANNED_CLASSES = (
    "inpatient",
    "emergency",
    "outpatient",
    "ambulatory",
    "urgentcare",
    "wellness",
)
# Weight of each year relative to the following year, for the trend and seasonality estimates.
TREND_DECAY = 0.5
SEASON_DECAY = 0.9
# Smoothing prior: at this many encounters, a class's own seasonality and the pooled seasonality have equal weight.
SEASON_PRIOR_ENCOUNTERS = 10_000


def _monthly_counts(monthly: DataFrame, year: int, classes: Sequence[str]) -> DataFrame:
    """Count encounters per class and month through `year`, zero-filling the missing months of that year."""
    zero_counts = create_literal_df(
        monthly.sparkSession,
        ["encounter_class", "encounters"],
        [(name, 0) for name in classes],
    )
    observed = filter_by_class(monthly, *classes).selectExpr(
        "encounter_class",
        "int(split_part(month, '-', 1)) AS year",
        "int(right(month, 2)) AS season",
        "encounters",
    )
    counts = union_all(
        zero_counts.selectExpr(
            "*", f"{year} AS year", "explode(sequence(1, 12)) AS season"
        ),
        observed,
    )
    return aggregate(
        counts.filter(f"year <= {year}"),
        ["encounter_class", "year", "season"],
        actual="sum(encounters)",
    )


def _forecast_year_totals(history: DataFrame) -> DataFrame:
    """Forecast each class's `year_total` at age 0 with a recency-weighted log-linear fit of its yearly totals.

    The forecast is capped at twice the class's highest yearly total, and decays for each year since its last encounter.
    """
    yearly = aggregate(
        history, ["encounter_class", "age"], encounters="sum(actual)"
    ).selectExpr(
        "*",
        "ln(encounters) AS level",
        "min(age) OVER (PARTITION BY encounter_class) AS newest",
    )
    weight = f"pow({TREND_DECAY}, age - newest)"
    moments = {
        "x": "age - newest",
        "y": "level",
        "xx": "pow(age - newest, 2)",
        "xy": "(age - newest) * level",
    }
    weighted_means = {
        name: f"sum({weight} * ({term})) / sum({weight})"
        for name, term in moments.items()
    }
    fitted = aggregate(
        yearly, ["encounter_class", "newest"], best="max(encounters)", **weighted_means
    )
    slope = "coalesce(try_divide(xy - x * y, xx - x * x), 0)"
    next_year_total = f"least(exp(y - {slope} * (x + 1)), 2 * best)"
    return fitted.selectExpr(
        "encounter_class",
        f"{next_year_total} * pow({TREND_DECAY}, newest - 1) AS year_total",
    )


def utilization_forecast(
    monthly: DataFrame, year: int, classes: Sequence[str] = PLANNED_CLASSES
) -> DataFrame:
    """Forecast each month of `year` from all earlier monthly utilization, alongside the actual count.

    Each class's yearly total is extrapolated from its exponential trend, then allocated to months by historical share.
    Both steps downweight older years. Window sizes are bounded by the number of classes and calendar months.
    """
    counts = _monthly_counts(monthly, year, classes).selectExpr(
        "*", f"{year} - year AS age"
    )
    weighted_count = f"IF(age > 0, actual * pow({SEASON_DECAY}, age - 1), 0)"
    pooled_share = f"(sum({weighted_count}) OVER (PARTITION BY season) + 1) / (sum({weighted_count}) OVER () + 12)"
    shares = counts.selectExpr(
        "*",
        f"""(sum({weighted_count}) OVER (PARTITION BY encounter_class, season) + {SEASON_PRIOR_ENCOUNTERS} * {pooled_share})
            / (sum({weighted_count}) OVER (PARTITION BY encounter_class) + {SEASON_PRIOR_ENCOUNTERS}) AS share""",
    )
    totals = _forecast_year_totals(counts.filter("age > 0 AND actual > 0"))
    return (
        shares.filter("age = 0")
        .join(totals, "encounter_class", "left")
        .selectExpr(
            "encounter_class",
            "format_string('%04d-%02d', year, season) AS month",
            "actual AS actual_encounters",
            "coalesce(year_total, 0) * share AS forecast_encounters",
        )
    )

"""Dashboard measures for any grouping and filter of the star schema.

Measures follow pivot table conventions: a zero count is null, and a ratio is null if an operand is null
or the divisor is 0. Three measures are *class-specific*: `inpatient_discharges`, `avg_los_days` and
`er_encounters` always use their own encounter class, regardless of the row's class or the class filter.
"""

import re
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.amounts import total
from carelake.functions.dates import date_key, date_literal, utc_day
from carelake.functions.text import is_in
from carelake.operators.grouping import aggregate
from carelake.operators.history import get_current_versions
from carelake.operators.joins import lookup_join, union_all
from carelake.plans.gold import CALENDAR_END, CALENDAR_START, age_band_expr, age_expr

_INPATIENT_DAYS = "IF(_class = 'inpatient', length_of_stay_days, NULL)"

# Aggregates computed in a single pass over the facts. `_selected` flags rows matching the date range and class
# filter, and `_prior` does the same for the prior year. `_class` is set on every row in the date range.
_SELECTED_AGGREGATES = {
    "_encounters": "count_if(_selected)",
    "_claimed": total("IF(_selected, total_claim_cost, NULL)"),
    "_covered": total("IF(_selected, payer_coverage, NULL)"),
    "_readmissions": "sum(IF(_selected, readmitted_30d, NULL))",
    "_prior_encounters": "count_if(_prior)",
    "_prior_claimed": total("IF(_prior, total_claim_cost, NULL)"),
}
_CLASS_SPECIFIC_AGGREGATES = {
    "_stays": "count_if(_class = 'inpatient')",
    "_stay_days": total(_INPATIENT_DAYS),
    "_timed_stays": f"count({_INPATIENT_DAYS})",
    "_er_visits": "count_if(_class = 'emergency')",
}
_BASE_AGGREGATES = {**_SELECTED_AGGREGATES, **_CLASS_SPECIFIC_AGGREGATES}
_AMOUNT_AGGREGATES = ("_claimed", "_covered", "_prior_claimed", "_stay_days")
_SELECTED_PATIENT_ID = "IF(_selected, patient_id, NULL)"

MEASURES = {
    "total_encounters": "nullif(_encounters, 0)",
    "unique_patients": "nullif(_patients, 0)",
    "visits_per_patient": "try_divide(_encounters, _patients)",
    "total_claim_cost": "_claimed",
    "avg_cost_per_encounter": "try_divide(_claimed, _encounters)",
    "payer_coverage_pct": "try_divide(_covered, _claimed)",
    "inpatient_discharges": "nullif(_stays, 0)",
    "readmissions_30d": "_readmissions",
    "readmission_rate_30d": "try_divide(_readmissions, _stays)",
    "avg_los_days": "try_divide(_stay_days, _timed_stays)",
    "er_encounters": "nullif(_er_visits, 0)",
    "er_share_pct": "try_divide(nullif(_er_visits, 0), _encounters)",
}
# The two added measures compare a date range with the same range a year earlier, and are null without a range.
MEASURES_WITH_YOY = {
    **MEASURES,
    "prior_cost": "_prior_claimed",
    "cost_yoy_pct": "try_divide(coalesce(_claimed, 0) - _prior_claimed, _prior_claimed)",
}

# Start and end dates of the reporting period, both inclusive.
DateRange = tuple[date, date]


def compute_measures(
    star_df: DataFrame,
    measure_names: Sequence[str] = tuple(MEASURES),
    by: Sequence[str] = (),
    where: str = "true",
    classes: Sequence[str] | None = None,
    days: DateRange | None = None,
) -> DataFrame:
    """Compute the named measures, grouped by the `by` columns.

    `where` filters the facts for all measures. `classes` filters on `encounter_class`, and `days` on the start
    date. They are passed separately because class-specific measures override the class filter, and year-over-year
    measures shift the date range. Prior-year facts are grouped under the following `year`.
    """
    agg_df = _compute_base_aggregates(
        _with_filter_flags(star_df, where, classes, days), by
    )
    if "encounter_class" in by:
        agg_df = _propagate_class_aggregates(agg_df, by).filter(
            _class_predicate(classes)
        )
    return agg_df.selectExpr(*by, *_measure_exprs(measure_names))


def compute_measure_subtotals(
    star_df: DataFrame,
    levels: Sequence[str],
    measure_names: Sequence[str] = tuple(MEASURES),
    where: str = "true",
    classes: Sequence[str] | None = None,
    days: DateRange | None = None,
) -> DataFrame:
    """Compute subtotals for each of the hierarchy's `levels` (given coarsest first), plus a grand total.

    `grain` holds a row's finest level, or `total`. Filters work as in `compute_measures`, and a group is
    included if it has matching facts in the current or prior-year period. Facts are pre-aggregated by finest
    level and patient before the rollup.
    """
    facts = _with_filter_flags(star_df, where, classes, days)
    # A rollup of empty input has no rows; a placeholder row guarantees a grand total without affecting any measure.
    placeholder_df = star_df.sparkSession.sql("SELECT 0L AS _encounters")
    per_patient = union_all(
        aggregate(
            facts, [*levels, f"{_SELECTED_PATIENT_ID} AS _patient"], **_BASE_AGGREGATES
        ),
        placeholder_df,
    )
    grain_cases = " ".join(
        f"WHEN grouping({level}) = 0 THEN '{level}'" for level in reversed(levels)
    )
    agg_df = per_patient.rollup(*levels).agg(
        F.expr(f"CASE {grain_cases} ELSE 'total' END AS grain"),
        F.expr("count(DISTINCT _patient) AS _patients"),
        *(F.expr(_rollup_expr(name)) for name in _BASE_AGGREGATES),
    )
    if "encounter_class" in levels:
        agg_df = _propagate_class_aggregates(agg_df, ["grain", *levels])
    filtered_df = agg_df.filter(
        "_encounters > 0 OR _prior_encounters > 0 OR grain = 'total'"
    )
    return filtered_df.selectExpr("grain", *levels, *_measure_exprs(measure_names))


def dashboard_as_of(
    fact_df: DataFrame, patient_history: DataFrame, days: Sequence[date] | None = None
) -> DataFrame:
    """Compute all measures per age band for the 12 months before each date in `days`, versus the prior year.

    Defaults to today in UTC. Ages are as of each date, and `known_patients` counts a band's patients with or
    without facts. Facts of unknown patients have a null band, and facts outside the calendar are excluded.
    """
    days = [datetime.now(UTC).date()] if days is None else sorted(set(days))
    as_of_expr = f"explode(CAST(array({', '.join(map(date_literal, days))}) AS ARRAY<DATE>)) AS as_of"
    patients = get_current_versions(patient_history).selectExpr(
        "patient_id", "birth_date", "death_date", "true AS _known"
    )
    joined_df = lookup_join(
        fact_df.filter(_start_date_predicate((CALENDAR_START, CALENDAR_END))),
        patients,
        "patient_id",
    )
    facts = (
        joined_df.selectExpr("*", f"{utc_day('start_ts')} AS _day", as_of_expr)
        .filter("_day >= add_months(as_of, -24) AND _day < as_of")
        .selectExpr("*", "_day >= add_months(as_of, -12) AS _selected")
        .selectExpr(
            "*",
            "NOT _selected AS _prior",
            "IF(_selected, encounter_class, NULL) AS _class",
        )
    )
    combined_df = union_all(
        facts, patients.selectExpr("*", "true AS _is_patient", as_of_expr)
    )
    group_exprs = [
        "as_of",
        f"IF(_known, {age_band_expr(age_expr('as_of'))}, NULL) AS age_group",
    ]
    agg_df = _compute_base_aggregates(
        combined_df, group_exprs, known_patients="count_if(_is_patient)"
    )
    return agg_df.selectExpr(
        "as_of", "age_group", "known_patients", *_measure_exprs(MEASURES_WITH_YOY)
    )


def _measure_exprs(measure_names: Sequence[str]) -> list[str]:
    return [f"{MEASURES_WITH_YOY[name]} AS {name}" for name in measure_names]


def _compute_base_aggregates(
    flagged_df: DataFrame, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    return aggregate(
        flagged_df,
        by,
        **_BASE_AGGREGATES,
        _patients=f"count(DISTINCT {_SELECTED_PATIENT_ID})",
        **extra_aggs,
    )


def _rollup_expr(column: str, over: str = "") -> str:
    return f"{total(column, over) if column in _AMOUNT_AGGREGATES else f'sum({column}) {over}'} AS {column}"


def _class_predicate(classes: Sequence[str] | None) -> str:
    return "true" if classes is None else is_in("encounter_class", classes)


def _start_date_predicate(days: DateRange, month_offset: int = 0) -> str:
    start_key, end_key = (
        date_key(f"add_months({date_literal(day)}, {month_offset})") for day in days
    )
    return f"(start_date_key >= {start_key} AND start_date_key <= {end_key})"


def _with_filter_flags(
    star_df: DataFrame,
    where: str,
    classes: Sequence[str] | None,
    days: DateRange | None,
) -> DataFrame:
    """Filter the facts and add the flags used by the aggregates. A fact in both periods appears twice."""
    if re.search(r"\bencounter_class\b", where, re.IGNORECASE):
        raise ValueError(
            "Pass a filter on encounter_class as `classes`, not in `where`."
        )
    facts = star_df.filter(where)
    if days is None:
        facts = facts.selectExpr("*", "0 AS _years_back")
    else:
        is_current = _start_date_predicate(days)
        is_prior = _start_date_predicate(days, -12)
        years_back_expr = f"explode(array_compact(array(IF({is_current}, 0, NULL), IF({is_prior}, 1, NULL)))) AS _years_back"
        facts = facts.filter(f"{is_current} OR {is_prior}").selectExpr(
            "*", years_back_expr
        )
        if "year" in facts.columns:
            facts = facts.withColumn("year", F.expr("year + _years_back"))
    return facts.selectExpr(
        "*",
        f"_years_back = 0 AND {_class_predicate(classes)} AS _selected",
        f"_years_back = 1 AND {_class_predicate(classes)} AS _prior",
        "IF(_years_back = 0, encounter_class, NULL) AS _class",
    )


def _propagate_class_aggregates(agg_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum the class-specific aggregates over a window partitioned by all grouping columns except the class."""
    partition_cols = [column for column in by if column != "encounter_class"]
    over = (
        f"OVER (PARTITION BY {', '.join(partition_cols)})"
        if partition_cols
        else "OVER ()"
    )
    window_exprs = [_rollup_expr(name, over) for name in _CLASS_SPECIFIC_AGGREGATES]
    return agg_df.selectExpr(*by, "_patients", *_SELECTED_AGGREGATES, *window_exprs)

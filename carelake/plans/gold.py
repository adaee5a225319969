"""Gold layer: the dimensions, the encounter fact table and its three aggregate tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.amounts import rounded_mean, rounded_ratio, rounded_total
from carelake.functions.dates import (
    SECONDS_PER_DAY,
    date_key,
    date_literal,
    days_between,
    utc_day,
    utc_month,
    full_years_between,
)
from carelake.functions.text import is_in, packed_id
from carelake.operators.grouping import aggregate
from carelake.operators.history import get_current_versions
from carelake.operators.joins import lookup_join
from carelake.operators.sequences import with_next_row
from carelake.schemas import SILVER_SCHEMAS, STAR_SCHEMAS

CALENDAR_START = date(2010, 1, 1)
CALENDAR_END = date(2030, 12, 31)
READMISSION_DAYS = 30
# Encounter classes for planned, non-inpatient care.
ROUTINE_CLASSES = ("outpatient", "ambulatory", "wellness")
# Sort order for a patient's encounters; encounter_id breaks ties on start time.
ENCOUNTER_ORDER = ("start_ts", "encounter_id")
# Age bands keyed by exclusive upper bound. All other ages, including null, fall into the oldest band.
AGE_BANDS = {18: "0-17", 40: "18-39", 65: "40-64"}
OLDEST_AGE_BAND = "65+"
# The fact table retains all of its silver input columns, so stored rows can be recomputed.
FACT_INPUT_COLUMNS = [
    name
    for name in STAR_SCHEMAS["fact_encounters"].names
    if name in SILVER_SCHEMAS["encounters"].names
]
# Inputs to the derived fact columns, in addition to encounter_id, patient_id and start_ts.
MEASURE_INPUT_FIELDS = (
    "stop_ts",
    "encounter_class",
    "total_claim_cost",
    "payer_coverage",
)


def dim_date(
    spark: SparkSession, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Build the date dimension with one row per day from `start` to `end`, inclusive."""
    day_offsets = spark.range(0, (end - start).days + 1, numPartitions=1)
    return day_offsets.selectExpr(
        f"date_add({date_literal(start)}, CAST(id AS INT)) AS date"
    ).selectExpr(
        f"{date_key('date')} AS date_key",
        "date",
        *(f"{part}(date) AS {part}" for part in ("year", "quarter", "month")),
        "date_format(date, 'MMMM') AS month_name",
        "dayname(date) AS weekday",
    )


def age_expr(as_of_expr: str) -> str:
    """Return a SQL expression for age in full years at death, or on `as_of_expr` for living patients."""
    return full_years_between("birth_date", f"coalesce(death_date, {as_of_expr})")


def age_band_expr(age: str) -> str:
    """Return a SQL expression that maps an age to its age band."""
    when_clauses = " ".join(
        f"WHEN {age} < {upper_bound} THEN '{band}'"
        for upper_bound, band in AGE_BANDS.items()
    )
    return f"CASE {when_clauses} ELSE '{OLDEST_AGE_BAND}' END"


def dim_patient(history: DataFrame, as_of: date) -> DataFrame:
    """Build the patient dimension from current versions, with age and age band at death or else on `as_of`."""
    return (
        get_current_versions(history)
        .selectExpr(
            "*",
            f"{age_expr(date_literal(as_of))} AS age",
            "death_date IS NOT NULL AS is_deceased",
        )
        .selectExpr("*", f"{age_band_expr('age')} AS age_group")
        .selectExpr(*STAR_SCHEMAS["dim_patient"].names)
    )


def filter_by_class(encounters: DataFrame, *classes: str) -> DataFrame:
    """Filter encounters to the given classes."""
    return encounters.filter(is_in("encounter_class", classes))


def with_length_of_stay(encounters: DataFrame) -> DataFrame:
    """Add `length_of_stay_days`, computed from whole seconds and rounded half away from zero to 2 decimals."""
    seconds = "(unix_seconds(stop_ts) - unix_seconds(start_ts))"
    step_seconds = SECONDS_PER_DAY // 100
    day_hundredths = f"({seconds} + IF({seconds} < 0, -1, 1) * {step_seconds // 2}) DIV {step_seconds}"
    return encounters.selectExpr(
        "*", f"({day_hundredths}) / 100D AS length_of_stay_days"
    )


def with_next_encounter(
    encounters: DataFrame, name: str, columns: Sequence[str]
) -> DataFrame:
    """Add a struct column `name` holding `columns` from the patient's next row in `encounters`."""
    return with_next_row(
        encounters, name, columns, keys=["patient_id"], order=ENCOUNTER_ORDER
    )


def with_next_stay(encounters: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Return inpatient stays with a `next_stay` struct and `gap_days` from discharge to the next admission.

    Only the immediately following stay is considered, regardless of provider. The gap is negative if the
    stays overlap by a day or more.
    """
    stays = with_next_encounter(
        filter_by_class(encounters, "inpatient"), "next_stay", ["start_ts", *columns]
    )
    return stays.selectExpr(
        "*", f"{days_between('stop_ts', 'next_stay.start_ts')} AS gap_days"
    )


def readmitted_within(days: int | str) -> str:
    """Return a SQL predicate on `with_next_stay` output for readmission 0 to `days` days after discharge."""
    return f"coalesce(gap_days >= 0 AND gap_days <= {days}, false)"


def flag_readmitted_stays(
    encounters: DataFrame, days: int = READMISSION_DAYS
) -> DataFrame:
    """Return inpatient stays, with `readmitted_<days>d` set to 1 on those followed by a readmission."""
    flag_expr = f"CAST({readmitted_within(days)} AS INT) AS readmitted_{days}d"
    return with_next_stay(encounters).selectExpr(*encounters.columns, flag_expr)


def with_readmission_flag(encounters: DataFrame) -> DataFrame:
    """Add `readmitted_30d` to all encounters. Non-inpatient rows are set to 0 and skip the shuffle."""
    non_inpatient = encounters.filter("NOT encounter_class <=> 'inpatient'").selectExpr(
        "*", "0 AS readmitted_30d"
    )
    return flag_readmitted_stays(encounters).unionByName(non_inpatient)


def with_fact_columns(encounters: DataFrame) -> DataFrame:
    """Add the derived fact columns. The input must include `MEASURE_INPUT_FIELDS`."""
    return with_length_of_stay(with_readmission_flag(encounters)).selectExpr(
        "*",
        f"{date_key(utc_day('start_ts'))} AS start_date_key",
        "total_claim_cost - payer_coverage AS patient_out_of_pocket",
    )


def fact_encounters(encounters: DataFrame) -> DataFrame:
    """Build one fact row per silver encounter, with length of stay, out-of-pocket cost and readmission flag."""
    return with_fact_columns(encounters).selectExpr(
        *STAR_SCHEMAS["fact_encounters"].names
    )


def agg_readmission_30d(fact: DataFrame) -> DataFrame:
    """Aggregate discharges and readmissions by provider and discharge month (null for ongoing stays)."""
    counts = aggregate(
        filter_by_class(fact, "inpatient"),
        ["provider_id", f"{utc_month('stop_ts')} AS discharge_month"],
        inpatient_discharges="count(*)",
        readmissions="sum(readmitted_30d)",
    )
    rate_expr = rounded_ratio("readmissions", "inpatient_discharges", places=4)
    return counts.selectExpr("*", f"{rate_expr} AS readmission_rate")


def join_condition_costs(conditions: DataFrame, fact: DataFrame) -> DataFrame:
    """Join each condition to its encounter's total claim cost, dropping conditions with no matching encounter."""
    return lookup_join(
        conditions,
        fact.selectExpr("encounter_id", "total_claim_cost"),
        "encounter_id",
        "inner",
    )


def agg_cost_by_condition(conditions: DataFrame, fact: DataFrame) -> DataFrame:
    """Aggregate claim costs by condition description.

    A claim is attributed in full to each of its diagnoses, so totals are not additive across conditions.
    """
    encounter_id_expr, patient_id_expr = (
        f"{packed_id(name)} AS {name}" for name in ("encounter_id", "patient_id")
    )
    conditions = conditions.selectExpr(
        "condition_desc", encounter_id_expr, patient_id_expr
    )
    fact = fact.selectExpr(encounter_id_expr, "total_claim_cost")
    # Unpivot each diagnosis into an encounter row, which carries the claim cost, and a patient row.
    stack_expr = "stack(2, true, encounter_id, total_claim_cost, false, patient_id, NULL) AS (is_encounter, id, claim)"
    totals_by_id = aggregate(
        join_condition_costs(conditions, fact).selectExpr("condition_desc", stack_expr),
        ["condition_desc", "is_encounter", "id"],
        cost="max(claim) * count(claim)",
        claims="count(claim)",
    )
    return aggregate(
        totals_by_id,
        ["condition_desc"],
        patients="count_if(NOT is_encounter AND id IS NOT NULL)",
        encounters="count_if(is_encounter)",
        total_cost=rounded_total("cost"),
        avg_cost_per_encounter=rounded_mean("cost", count="sum(claims)"),
    )


def agg_utilization_monthly(fact: DataFrame) -> DataFrame:
    """Aggregate encounters, patients, cost and average length of stay by start month and encounter class."""
    return aggregate(
        fact,
        [f"{utc_month('start_ts')} AS month", "encounter_class"],
        encounters="count(*)",
        patients=f"count(DISTINCT {packed_id('patient_id')})",
        total_cost=rounded_total("total_claim_cost"),
        avg_los_days=rounded_mean("length_of_stay_days"),
    )


def aggregates(fact: DataFrame, conditions: DataFrame) -> dict[str, DataFrame]:
    """Build the three aggregate tables of the star schema, keyed by table name."""
    return {
        "agg_readmission_30d": agg_readmission_30d(fact),
        "agg_cost_by_condition": agg_cost_by_condition(conditions, fact),
        "agg_utilization_monthly": agg_utilization_monthly(fact),
    }

"""Inpatient bed and emergency care utilization.

Encounters are aggregated or partitioned by day before any per-key window. This bounds the window partition
size by the number of days, regardless of how many encounters an organization or patient ID has.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame

from carelake.functions.dates import date_literal, utc_day
from carelake.operators.grouping import aggregate
from carelake.plans.gold import (
    CALENDAR_END,
    CALENDAR_START,
    filter_by_class,
    with_next_encounter,
)


def inpatient_daily_census(
    fact: DataFrame, start: date = CALENDAR_START, end: date = CALENDAR_END
) -> DataFrame:
    """Compute admissions, discharges and midnight occupancy per organization for each day covered by a stay.

    Ongoing stays and those that stop before they start are excluded. Each stay produces two events regardless
    of its length, and occupancy is the running sum of admissions minus discharges.
    """
    start_sql = date_literal(start)
    end_sql = date_literal(end)
    events = (
        filter_by_class(fact, "inpatient")
        .filter("stop_ts >= start_ts")
        .selectExpr(
            "organization_id",
            f"stack(2, {utc_day('start_ts')}, true, {utc_day('stop_ts')}, false) AS (event_day, admitted)",
        )
    )
    # Clamp out-of-range events to the day before or after the range so they still count toward occupancy.
    daily = aggregate(
        events,
        [
            "organization_id",
            f"least(greatest(event_day, {start_sql} - 1), {end_sql} + 1) AS day",
        ],
        came="count_if(admitted)",
        went="count_if(NOT admitted)",
    )
    window = "OVER (PARTITION BY organization_id ORDER BY day)"
    return (
        daily.selectExpr(
            "*",
            f"sum(came - went) {window} AS occupied_beds",
            f"lead(day) {window} AS next_day",
        )
        .selectExpr(
            "*",
            "explode(sequence(day, IF(occupied_beds > 0, next_day - 1, day))) AS census_date",
        )
        .filter(f"census_date BETWEEN {start_sql} AND {end_sql}")
        .selectExpr(
            "organization_id",
            "census_date",
            "IF(census_date = day, came, 0) AS admissions",
            "IF(census_date = day, went, 0) AS discharges",
            "occupied_beds",
        )
    )


def frequent_er_patients(
    fact: DataFrame, min_visits: int = 4, within_days: int = 365
) -> DataFrame:
    """Find patients with at least `min_visits` emergency visits in any rolling window, and their peak date."""
    daily = aggregate(
        filter_by_class(fact, "emergency"),
        ["patient_id", f"{utc_day('start_ts')} AS day"],
        visits="count(*)",
    )
    rolling_window = f"OVER (PARTITION BY patient_id ORDER BY unix_date(day) RANGE {within_days - 1} PRECEDING)"
    per_patient = aggregate(
        daily.selectExpr("*", f"sum(visits) {rolling_window} AS recent"),
        ["patient_id"],
        first_reached=f"min(IF(recent >= {min_visits}, day, NULL))",
        peak_visits="max(recent)",
        peak_date="min_by(day, struct(-recent, day))",
        er_visits="sum(visits)",
    )
    return per_patient.filter("first_reached IS NOT NULL")


def er_return_visits(encounters: DataFrame, within_hours: int = 72) -> DataFrame:
    """Count each organization's completed ER visits and those followed by a return to any ER in `within_hours`."""
    visits = with_next_encounter(
        filter_by_class(encounters, "emergency"), "next_visit", ["start_ts"]
    )
    gap_micros = "unix_micros(next_visit.start_ts) - unix_micros(stop_ts)"
    counts = aggregate(
        visits.filter("stop_ts IS NOT NULL"),
        ["organization_id"],
        er_visits="count(*)",
        return_visits=f"count_if({gap_micros} BETWEEN 0 AND {timedelta(hours=within_hours) // timedelta(microseconds=1)})",
    )
    return counts.selectExpr("*", "return_visits / er_visits AS return_rate")

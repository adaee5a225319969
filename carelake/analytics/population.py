"""Per-member utilization and cost for the living population, including patients with no encounters."""

from datetime import date

from pyspark.sql import DataFrame

from carelake.functions.amounts import total
from carelake.functions.dates import date_literal, utc_day, full_years_between
from carelake.operators.grouping import aggregate
from carelake.operators.joins import lookup_join, union_all
from carelake.operators.quality import drop_null_rows
from carelake.plans.gold import age_band_expr


def population_utilization_rates(
    encounters: DataFrame, patients: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compute membership, utilization, cost per member and annualized rates per 1,000 by month, age band and gender.

    Patients with a birth date are members from their birth month through their death month, banded by age on
    the first of each month. Encounters outside that period are excluded. Patients with the same gender,
    membership period and age reference month are aggregated into cohorts before exploding into member months.
    """
    members = drop_null_rows(patients, ["birth_date"]).selectExpr(
        "patient_id",
        "gender",
        # For birthdays after the first of the month, age increments on the first of the next month.
        "add_months(trunc(birth_date - 1, 'month'), 1) AS ages_from",
        f"greatest(trunc(birth_date, 'month'), {date_literal(date(first_year, 1, 1))}) AS joins",
        f"least(trunc(death_date, 'month'), {date_literal(date(last_year, 12, 1))}) AS leaves",
    )
    cohorts = aggregate(
        members.filter("joins <= leaves"),
        ["gender", "ages_from", "joins", "leaves"],
        heads="count(*)",
    )
    member_months = cohorts.selectExpr(
        "*", "explode(sequence(0, int(months_between(leaves, joins)))) AS elapsed"
    )
    dated_encounters = encounters.selectExpr(
        "*", f"trunc({utc_day('start_ts')}, 'month') AS first_day"
    )
    monthly_totals = aggregate(
        union_all(
            member_months.selectExpr("*", "add_months(joins, elapsed) AS first_day"),
            lookup_join(
                dated_encounters,
                members,
                "patient_id",
                "inner",
                "first_day >= joins AND first_day <= leaves",
            ),
        ),
        [
            "first_day",
            f"{age_band_expr(full_years_between('ages_from', 'first_day'))} AS age_group",
            "gender",
        ],
        members="sum(heads)",
        encounters="count(encounter_id)",
        inpatient_stays="count_if(encounter_class = 'inpatient')",
        er_visits="count_if(encounter_class = 'emergency')",
        total_cost=f"coalesce({total('total_claim_cost')}, 0)",
    )
    return monthly_totals.selectExpr(
        "date_format(first_day, 'yyyy-MM') AS month",
        "* EXCEPT (first_day)",
        "total_cost / members AS cost_per_member",
        "12000 * inpatient_stays / members AS stays_per_1000",
        "12000 * er_visits / members AS er_visits_per_1000",
    )

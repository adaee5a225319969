"""Temporal consistency checks for encounters."""

from pyspark.sql import DataFrame

from carelake.functions.dates import days_between, utc_day
from carelake.operators.joins import lookup_join
from carelake.operators.sequences import with_running_aggregate
from carelake.plans.gold import ENCOUNTER_ORDER, filter_by_class


def overlapping_stays(encounters: DataFrame) -> DataFrame:
    """Return stays that overlap an earlier stay for the same patient, paired with the earlier stay that ends last.

    Overlaps are double-counted in the bed census and can cause a readmission to go unflagged. A stay with a null
    `stop_ts` is treated as open and as ending last: `earlier_is_open` is then true and the day count is null.
    """
    stays = with_running_aggregate(
        filter_by_class(encounters, "inpatient"),
        "open_stay",
        "max",
        "struct(stop_ts IS NULL AS is_open, stop_ts, encounter_id)",
        keys=["patient_id"],
        order=ENCOUNTER_ORDER,
        inclusive=False,
    )
    return stays.filter("open_stay.is_open OR open_stay.stop_ts > start_ts").selectExpr(
        "encounter_id",
        "patient_id",
        "start_ts",
        "open_stay.encounter_id AS earlier_encounter_id",
        f"{days_between('start_ts', 'open_stay.stop_ts')} AS days_before_earlier_stop",
        "open_stay.is_open AS earlier_is_open",
    )


def encounters_outside_lifetime(
    encounters: DataFrame, patients: DataFrame
) -> DataFrame:
    """Return encounters that start before the patient's birth date or after their death date, with the gap in days.

    Pass each patient's latest record as `patients`; the address history may be missing a death date.
    """
    patient_dates = patients.selectExpr("patient_id", "birth_date", "death_date")
    joined = lookup_join(encounters, patient_dates, "patient_id", "inner").selectExpr(
        "*", f"{utc_day('start_ts')} AS day"
    )
    return joined.filter("day < birth_date OR day > death_date").selectExpr(
        "encounter_id",
        "patient_id",
        "start_ts",
        "IF(day < birth_date, 'before_birth', 'after_death') AS finding",
        "IF(day < birth_date, datediff(birth_date, day), datediff(day, death_date)) AS days_outside",
    )

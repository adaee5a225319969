"""Audits of pending changes and stale attributes in the SCD2 patient history."""

from datetime import date

from pyspark.sql import DataFrame

from carelake.functions.dates import utc_day
from carelake.operators.history import (
    get_current_versions,
    scd2_preview_changes,
    scd2_build_history,
)
from carelake.plans.silver import (
    TRACKED_ADDRESS_COLUMNS,
    clean_patients,
    patient_history,
    build_patient_observations,
)
from carelake.sources.deliveries import filter_loaded_before, filter_loaded_on

# Changes to these patient attributes do not create a new SCD2 version.
UNTRACKED_COLUMNS = (
    "birth_date",
    "death_date",
    "name_hash",
    "gender",
    "race",
    "ethnicity",
    "marital",
    "county",
    "income",
    "healthcare_expenses",
    "healthcare_coverage",
)


def patient_address_changes(raw_df: DataFrame, load_date: date) -> DataFrame:
    """Return the old and new address of each patient whose current version is closed by the load on `load_date`."""
    history = patient_history(filter_loaded_before(raw_df, load_date))
    return scd2_preview_changes(
        history,
        clean_patients(filter_loaded_on(raw_df, load_date)),
        "patient_id",
        TRACKED_ADDRESS_COLUMNS,
    )


def stale_patient_attributes(raw_df: DataFrame) -> DataFrame:
    """Return patients whose latest source record differs from their current version, with the stale columns."""
    patient_window = """OVER (PARTITION BY patient_id ORDER BY effective_from
                             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""
    observations = build_patient_observations(raw_df).selectExpr(
        "*",
        f"last(struct(effective_from, {', '.join(UNTRACKED_COLUMNS)})) {patient_window} AS latest",
    )
    diff_exprs = ", ".join(
        f"IF({name} <=> latest.{name}, NULL, '{name}')"
        for name in sorted(UNTRACKED_COLUMNS)
    )
    diffs = get_current_versions(
        scd2_build_history(observations, "patient_id")
    ).selectExpr(
        "patient_id",
        f"concat_ws(',', {diff_exprs}) AS stale_columns",
        "effective_from",
        f"{utc_day('latest.effective_from')} AS latest_load",
        "death_date IS NULL AND latest.death_date IS NOT NULL AS missed_death",
    )
    return diffs.filter("stale_columns != ''")

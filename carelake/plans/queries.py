"""Entry points that build individual silver and gold tables from the raw archive.

Each takes a SparkSession and the archive directory, writes the table to a new scratch lake and reads it back.
"""

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.dates import date_key, start_of_day, utc_day
from carelake.operators.grouping import aggregate
from carelake.operators.quality import drop_null_rows
from carelake.plans.gold import fact_encounters
from carelake.plans.incremental import FactChanges, merge_patients
from carelake.plans.silver import clean_encounters, dq_summary, get_latest_records
from carelake.plans.warehouse import REPORTING_DATE, REPORTING_TIME, DerivedWarehouse
from carelake.sources.deliveries import (
    get_last_two_load_dates,
    filter_loaded_before,
    filter_loaded_on,
    read_raw_table,
)
from carelake.sources.lake import Lake
from carelake.sources.scratch import materialize


def _write_silver(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return Lake.scratch(spark).replace_table(
        DerivedWarehouse(spark, data_dir).silver(table), "silver", table
    )


def _write_gold(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return Lake.scratch(spark).replace_table(
        DerivedWarehouse(spark, data_dir).gold(table), "gold", table
    )


def silver_patients_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the patient history from each patient's latest record."""
    history = Lake.scratch(spark).patient_history
    merge_patients(history, read_raw_table(spark, data_dir, "patients"), REPORTING_TIME)
    return history.read()


def silver_patients_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the patient history from earlier loads, then merge the latest load into it."""
    history = Lake.scratch(spark).patient_history
    patients = read_raw_table(spark, data_dir, "patients")
    previous_load_date, latest_load_date = get_last_two_load_dates(
        patients, default=REPORTING_DATE
    )
    if previous_load_date:
        merge_patients(
            history,
            filter_loaded_before(patients, latest_load_date),
            start_of_day(previous_load_date),
        )
    merge_patients(
        history,
        filter_loaded_on(patients, latest_load_date),
        start_of_day(latest_load_date),
    )
    return history.read()


def silver_patients_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full SCD2 history, with a new version for every load that changed a patient's address."""
    history = Lake.scratch(spark).patient_history
    history.replace(DerivedWarehouse(spark, data_dir).silver("patients"))
    return history.read()


def silver_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each encounter's latest record, parsed and validated, with data quality flags."""
    return _write_silver(spark, data_dir, "encounters")


def silver_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write parsed conditions, deduplicated by patient, encounter and code."""
    return _write_silver(spark, data_dir, "conditions")


def silver_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each provider's latest record."""
    return _write_silver(spark, data_dir, "providers")


def silver_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each payer's latest name."""
    return _write_silver(spark, data_dir, "payers")


def silver_procedures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all parsed procedure records without deduplication."""
    return _write_silver(spark, data_dir, "procedures")


def silver_dq_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the total count of cleaned encounters and the count for each data quality flag."""
    summary = dq_summary(DerivedWarehouse(spark, data_dir).silver("encounters"))
    return Lake.scratch(spark).replace_table(summary, "silver", "dq_summary")


def gold_dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the date dimension and return it with the number of encounters starting on each date."""
    encounters = DerivedWarehouse(spark, data_dir).encounters()
    daily_counts = aggregate(
        encounters,
        [f"{date_key(utc_day('start_ts'))} AS date_key"],
        encounters="count(*)",
    )
    return (
        _write_gold(spark, data_dir, "dim_date")
        .join(daily_counts, "date_key", "left")
        .fillna({"encounters": 0})
    )


def gold_dim_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current patient versions with age, age band and a deceased flag."""
    return _write_gold(spark, data_dir, "dim_patient")


def gold_fact_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the encounter fact table with length of stay, out-of-pocket cost and readmission flag."""
    return _write_gold(spark, data_dir, "fact_encounters")


def gold_readmission_30d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write discharges and 30-day readmissions by provider and month."""
    return _write_gold(spark, data_dir, "agg_readmission_30d")


def gold_cost_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write encounter claim costs aggregated by diagnosed condition."""
    return _write_gold(spark, data_dir, "agg_cost_by_condition")


def gold_utilization_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write encounter and patient counts, cost and average length of stay by month and encounter class."""
    return _write_gold(spark, data_dir, "agg_utilization_monthly")


def fact_incremental_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the fact table from earlier loads, upsert the latest load and return the change report."""
    encounters = read_raw_table(spark, data_dir, "encounters")
    _, latest_load_date = get_last_two_load_dates(encounters, default=REPORTING_DATE)
    fact = Lake.scratch(spark).table("gold", "fact_encounters")
    fact.replace(
        fact_encounters(
            clean_encounters(filter_loaded_before(encounters, latest_load_date))
        )
    )
    updates = get_latest_records(
        drop_null_rows(filter_loaded_on(encounters, latest_load_date), ["id"]),
        few_repeats=True,
    )
    changes = FactChanges.of(fact, materialize(updates))
    changes.apply()
    return changes.report()

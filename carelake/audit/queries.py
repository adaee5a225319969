"""Audit query entry points. Each takes a SparkSession and the path of a lake or a raw data archive."""

from pyspark.sql import DataFrame, SparkSession

from carelake.audit import claims, loads, orphans, patient_history, profile, timelines
from carelake.plans.silver import clean_patients
from carelake.plans.warehouse import REPORTING_DATE, open_warehouse
from carelake.schemas import SOURCE_TABLES
from carelake.sources.deliveries import load_dates
from carelake.sources.lake import Lake


def encounter_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine encounter rows excluded from silver and return them with their rejection reason."""
    rejects = loads.encounter_rejects(
        open_warehouse(spark, data_dir).delivered("encounters")
    )
    quarantined = Lake.scratch(spark).replace_table(rejects, "quarantine", "encounters")
    return quarantined.selectExpr(
        "id", "patient", "start_at", "total_claim_cost", "ingest_date", "reason"
    )


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the new, late-arriving, corrected, resent, duplicate and null-key rows in each encounter load."""
    return loads.load_reconciliation(
        open_warehouse(spark, data_dir).delivered("encounters")
    )


def utilization_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly utilization metrics restated by each load."""
    return loads.utilization_restatement(
        open_warehouse(spark, data_dir).delivered("encounters")
    )


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and orphaned values for each foreign key in silver."""
    warehouse = open_warehouse(spark, data_dir)
    tables = {
        name: warehouse.silver(name)
        for name in ("conditions", "procedures", "providers", "payers")
    }
    tables["patients"] = clean_patients(warehouse.delivered("patients"))
    tables["encounters"] = warehouse.encounters("provider_id", "payer_id")
    return orphans.orphan_audit(tables)


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column, including the number of values that cleaning would convert to null."""
    warehouse = open_warehouse(spark, data_dir)
    return profile.raw_column_profile(
        {table: warehouse.delivered(table) for table in SOURCE_TABLES}
    )


def patient_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients whose address in the latest load differs from their current version."""
    patients = open_warehouse(spark, data_dir).delivered("patients")
    return patient_history.patient_address_changes(
        patients, max(load_dates(patients), default=REPORTING_DATE)
    )


def stale_patient_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients whose current version is missing a later update to a death date, name or amount."""
    return patient_history.stale_patient_attributes(
        open_warehouse(spark, data_dir).delivered("patients")
    )


def claim_procedure_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters whose claim total differs from the base cost plus the billed procedures."""
    warehouse = open_warehouse(spark, data_dir)
    encounters = warehouse.encounters(
        "encounter_class", "base_cost", "total_claim_cost"
    )
    return claims.claim_procedure_reconciliation(
        encounters, warehouse.delivered("procedures")
    )


def overlapping_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return inpatient stays that overlap an earlier stay for the same patient."""
    return timelines.overlapping_stays(
        open_warehouse(spark, data_dir).encounters("stop_ts", "encounter_class")
    )


def encounters_outside_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return encounters that start before the patient's birth date or after their death date."""
    warehouse = open_warehouse(spark, data_dir)
    patients = clean_patients(warehouse.delivered("patients"))
    return timelines.encounters_outside_lifetime(warehouse.encounters(), patients)

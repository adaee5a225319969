"""Analytics query entry points. Each takes a SparkSession and the path to a lake or an archive of source batches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.analytics import (
    conditions,
    costs,
    patients,
    population,
    providers,
    readmissions,
    sketches,
    utilization,
)
from carelake.plans.gold import CALENDAR_START, flag_readmitted_stays
from carelake.plans.silver import clean_patients
from carelake.plans.warehouse import REPORTING_DATE, open_warehouse
from carelake.sources.lake import Lake


def readmission_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 30-day readmission with its index stay and the gap in days."""
    encounters = open_warehouse(spark, data_dir).encounters(
        "provider_id", "stop_ts", "encounter_class"
    )
    return readmissions.readmission_pairs(encounters)


def hidden_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find readmissions the fact table misses because one person has multiple patient IDs."""
    warehouse = open_warehouse(spark, data_dir)
    identity_clusters = patients.patient_identity_clusters(
        warehouse.delivered("patients")
    )
    return readmissions.hidden_readmissions(
        warehouse.encounters("stop_ts", "encounter_class"), identity_clusters
    )


def readmission_windows_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 7-, 30-, 60- and 90-day readmission rates and costs per payer."""
    warehouse = open_warehouse(spark, data_dir)
    encounters = warehouse.encounters(
        "payer_id", "stop_ts", "encounter_class", "total_claim_cost"
    )
    return readmissions.readmission_windows_by_payer(
        encounters, warehouse.gold("dim_payer")
    )


def readmission_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the readmission rate per diagnosis."""
    warehouse = open_warehouse(spark, data_dir)
    return readmissions.readmission_by_condition(
        warehouse.stays(), warehouse.silver("conditions")
    )


def readmission_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stays linked by 30-day readmissions into episodes, with their time span and cost."""
    return readmissions.readmission_chains(
        open_warehouse(spark, data_dir).stays("total_claim_cost")
    )


def risk_adjusted_readmissions(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compare observed and expected readmissions per organization, adjusted for age and gender."""
    warehouse = open_warehouse(spark, data_dir, as_of)
    return readmissions.risk_adjusted_readmissions(
        warehouse.stays("organization_id"), warehouse.gold("dim_patient")
    )


def post_discharge_followup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each discharge with its first follow-up visit and the days to follow-up."""
    encounters = open_warehouse(spark, data_dir).encounters(
        "stop_ts", "encounter_class"
    )
    return readmissions.post_discharge_followup(
        flag_readmitted_stays(encounters), encounters
    )


def inpatient_daily_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count admissions, discharges and occupied beds per organization and day."""
    encounters = open_warehouse(spark, data_dir).encounters(
        "organization_id", "stop_ts", "encounter_class"
    )
    return utilization.inpatient_daily_census(encounters)


def frequent_er_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients with four or more emergency visits in any 365-day window."""
    return utilization.frequent_er_patients(
        open_warehouse(spark, data_dir).encounters("encounter_class")
    )


def er_return_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 72-hour emergency return visit rate per organization."""
    encounters = open_warehouse(spark, data_dir).encounters(
        "organization_id", "stop_ts", "encounter_class"
    )
    return utilization.er_return_visits(encounters)


def patient_cost_summary(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Summarize each patient's lifetime utilization, cost, diagnoses and procedures."""
    warehouse = open_warehouse(spark, data_dir, as_of)
    return costs.patient_cost_summary(
        warehouse.gold("dim_patient"),
        warehouse.gold("fact_encounters"),
        warehouse.silver("conditions"),
        warehouse.silver("procedures"),
    )


def cost_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of claim cost by patient percentile, highest cost first."""
    return costs.cost_concentration(
        open_warehouse(spark, data_dir).encounters("total_claim_cost")
    )


def procedure_cost_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volume and cost per procedure and encounter class."""
    warehouse = open_warehouse(spark, data_dir)
    encounters = warehouse.encounters("encounter_class")
    return costs.procedure_cost_by_class(warehouse.silver("procedures"), encounters)


def comorbidity_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute patient counts and lift for pairs of co-occurring diagnoses."""
    return conditions.comorbidity_pairs(
        open_warehouse(spark, data_dir).silver("conditions")
    )


def frequent_condition_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find diagnosis combinations shared by at least 1% of diagnosed patients."""
    return conditions.frequent_condition_sets(
        open_warehouse(spark, data_dir).silver("conditions")
    )


def condition_prevalence_yearly(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Count active and new patients per diagnosis and year, through the last full year."""
    diagnoses = open_warehouse(spark, data_dir).silver("conditions")
    return conditions.condition_prevalence_yearly(
        diagnoses, CALENDAR_START.year, as_of.year - 1
    )


def population_utilization_rates(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute cost per member month, and stays and ER visits per 1,000 member years, through the last full year."""
    warehouse = open_warehouse(spark, data_dir)
    encounters = warehouse.encounters("encounter_class", "total_claim_cost")
    cleaned_patients = clean_patients(warehouse.delivered("patients"))
    return population.population_utilization_rates(
        encounters, cleaned_patients, CALENDAR_START.year, as_of.year - 1
    )


def encounter_address_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each encounter to the patient address on record at its start time."""
    warehouse = open_warehouse(spark, data_dir)
    return patients.encounter_address_as_of(
        warehouse.encounters(), warehouse.silver("patients")
    )


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient IDs that belong to the same person, since duplicate records hide readmissions."""
    return patients.patient_identity_clusters(
        open_warehouse(spark, data_dir).delivered("patients")
    )


def provider_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank providers by PageRank over patient transitions between providers."""
    return providers.provider_flow_rank(
        open_warehouse(spark, data_dir).encounters("provider_id")
    )


def continuity_of_care(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute continuity-of-care metrics over each patient's routine visits."""
    return providers.continuity_of_care(
        open_warehouse(spark, data_dir).encounters("provider_id", "encounter_class")
    )


def approx_unique_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store monthly HyperLogLog patient sketches per class and roll them up to yearly and overall estimates."""
    monthly_sketches = sketches.monthly_patient_sketches(
        open_warehouse(spark, data_dir).encounters("encounter_class")
    )
    stored_sketches = Lake.scratch(spark).replace_table(
        monthly_sketches, "serving", "patient_sketches"
    )
    return sketches.roll_up_patient_sketches(stored_sketches)


def approx_claim_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentile claim cost per year and encounter class."""
    claims = open_warehouse(spark, data_dir).encounters(
        "encounter_class", "total_claim_cost"
    )
    return sketches.approx_claim_quantiles(claims)


def approx_busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in raw encounters, such as placeholder patients and default providers."""
    return sketches.approx_busiest_keys(
        open_warehouse(spark, data_dir).delivered("encounters")
    )

"""Model entry points. Each takes a Spark session and the directory of a data lake or a delivery archive."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.models import claim_cost, forecast, readmission_risk, segments
from carelake.plans.gold import with_length_of_stay
from carelake.plans.silver import clean_patients
from carelake.plans.warehouse import REPORTING_DATE, open_warehouse


def _training_cutoff(as_of: date) -> date:
    """Return the train/test split date, which holds out the last two full years for evaluation."""
    return date(as_of.year - 2, 1, 1)


def readmission_risk_model(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Train on earlier discharges and return each recent discharge's readmission risk and actual outcome."""
    warehouse = open_warehouse(spark, data_dir)
    patients = clean_patients(warehouse.delivered("patients"))
    return readmission_risk.predict_readmission_risk(
        warehouse.stays("reason_desc"), patients, _training_cutoff(as_of)
    )


def claim_cost_model(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compare each recent claim with the cost predicted from earlier encounters, to identify claims for review."""
    claims = open_warehouse(spark, data_dir).encounters(
        "stop_ts", "encounter_class", "base_cost", "total_claim_cost"
    )
    return claim_cost.claim_excess(with_length_of_stay(claims), _training_cutoff(as_of))


def patient_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into six segments by utilization and cost, for care management."""
    encounters = open_warehouse(spark, data_dir).encounters(
        "encounter_class", "total_claim_cost"
    )
    return segments.patient_segments(encounters)


def utilization_forecast(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Forecast the last full year's encounters per class and month from earlier years, alongside the actuals."""
    monthly = open_warehouse(spark, data_dir).gold("agg_utilization_monthly")
    return forecast.utilization_forecast(monthly, as_of.year - 1)

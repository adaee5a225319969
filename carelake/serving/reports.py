"""Standard reports on the gold layer.

Each report pre-aggregates the fact table to one row per key before joining a dimension, so a skewed
payer, provider or patient key enters the join as a single row.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.amounts import total
from carelake.functions.dates import utc_year
from carelake.functions.text import packed_id
from carelake.operators.grouping import aggregate, get_top_n
from carelake.plans.gold import filter_by_class
from carelake.serving.star import star_join

# Below this many discharges a readmission rate is too noisy to report.
MIN_DISCHARGES = 20


def with_payer_name(
    per_payer: DataFrame, dim_payer: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add `payer_name` to per-payer aggregates; unmatched rows are dropped by default."""
    return per_payer.join(
        dim_payer.selectExpr("payer_id", "payer_name"), "payer_id", how
    )


def with_provider_name(per_provider: DataFrame, dim_provider: DataFrame) -> DataFrame:
    """Add `provider_name` to per-provider aggregates; unmatched rows are dropped."""
    return per_provider.join(
        dim_provider.selectExpr("provider_id", "provider_name"), "provider_id"
    )


def cost_by_payer(fact_df: DataFrame, dim_payer: DataFrame) -> DataFrame:
    """Return encounters and total claim cost per payer name, highest cost first. Same-name payers are combined."""
    per_payer = aggregate(
        fact_df, ["payer_id"], encounters="count(*)", cost=total("total_claim_cost")
    )
    per_name = aggregate(
        with_payer_name(per_payer, dim_payer),
        ["payer_name"],
        encounters="sum(encounters)",
        total_cost=total("cost"),
    )
    return per_name.orderBy(
        F.desc_nulls_last("total_cost"), F.asc_nulls_last("payer_name")
    )


def top_payer(fact_df: DataFrame, dim_payer: DataFrame) -> DataFrame:
    """Return the highest-cost row of `cost_by_payer`, comparing totals to the cent and breaking ties by name."""
    cost_order = F.round("total_cost", 2).desc_nulls_last()
    return (
        cost_by_payer(fact_df, dim_payer)
        .orderBy(cost_order, F.asc_nulls_last("payer_name"))
        .limit(1)
    )


def provider_readmission_rates(
    agg_readmission: DataFrame,
    dim_provider: DataFrame,
    min_discharges: int = MIN_DISCHARGES,
) -> DataFrame:
    """Return the readmission rate per provider name across all months, highest first."""
    per_provider = aggregate(
        agg_readmission,
        ["provider_id"],
        stays="sum(inpatient_discharges)",
        returns="sum(readmissions)",
    )
    per_name = aggregate(
        with_provider_name(per_provider, dim_provider),
        ["provider_name"],
        discharges="sum(stays)",
        readmission_rate="try_divide(sum(returns), sum(stays))",
    )
    return per_name.filter(f"discharges >= {min_discharges}").orderBy(
        F.desc("readmission_rate"), F.asc_nulls_last("provider_name")
    )


def top_readmission_providers(
    agg_readmission: DataFrame, dim_provider: DataFrame, n: int = 10
) -> DataFrame:
    """Return the top `n` rows of `provider_readmission_rates`, with their position."""
    rates = provider_readmission_rates(agg_readmission, dim_provider)
    return get_top_n(
        rates, [F.desc("readmission_rate"), F.asc_nulls_last("provider_name")], n
    )


def los_by_age_group(fact_df: DataFrame, dim_patient: DataFrame) -> DataFrame:
    """Return the inpatient stay count and average length of stay per age band, excluding unknown patients."""
    per_patient = aggregate(
        filter_by_class(fact_df, "inpatient"),
        ["patient_id"],
        stays="count(*)",
        days=total("length_of_stay_days"),
        timed_stays="count(length_of_stay_days)",
    )
    return aggregate(
        per_patient.join(dim_patient, "patient_id"),
        ["age_group"],
        stays="sum(stays)",
        avg_los_days=f"try_divide({total('days')}, sum(timed_stays))",
    )


def er_by_year(fact_df: DataFrame) -> DataFrame:
    """Count emergency encounters per start year."""
    return aggregate(
        filter_by_class(fact_df, "emergency"),
        [f"{utc_year('start_ts')} AS year"],
        er_encounters="count(*)",
    )


def payer_mix_by_age(
    fact_df: DataFrame, dim_payer: DataFrame, dim_patient: DataFrame
) -> DataFrame:
    """Return utilization, cost and readmissions per payer name and age band. Unmatched facts are grouped under null."""
    fact_df, dim_patient = (
        df.withColumn("patient_id", F.expr(packed_id("patient_id")))
        for df in (fact_df, dim_patient)
    )
    per_member = aggregate(
        fact_df,
        ["payer_id", "patient_id"],
        encounters="count(*)",
        cost=total("total_claim_cost"),
        stays="count_if(encounter_class = 'inpatient')",
        returns="sum(readmitted_30d)",
    )
    return aggregate(
        star_join(per_member, dim_patient=dim_patient, dim_payer=dim_payer),
        ["payer_name", "age_group"],
        encounters="sum(encounters)",
        patients="count(DISTINCT patient_id)",
        total_cost=total("cost"),
        inpatient_discharges="sum(stays)",
        readmissions="sum(returns)",
    )

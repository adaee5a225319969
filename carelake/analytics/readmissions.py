"""Readmissions by window, diagnosis, episode and organization, and post-discharge follow-up."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carelake.functions.amounts import mean, total
from carelake.functions.dates import days_between
from carelake.operators.grouping import aggregate
from carelake.operators.joins import lookup_join, union_all
from carelake.operators.quality import drop_null_rows
from carelake.operators.sequences import merge_runs, with_running_aggregate
from carelake.plans.gold import (
    ENCOUNTER_ORDER,
    READMISSION_DAYS,
    ROUTINE_CLASSES,
    filter_by_class,
    flag_readmitted_stays,
    readmitted_within,
    with_next_stay,
)
from carelake.serving.reports import with_payer_name
from carelake.sources.scratch import materialize

WINDOWS_IN_DAYS = (7, 30, 60, 90)


def readmission_pairs(
    encounters: DataFrame, days: int = READMISSION_DAYS, more: Sequence[str] = ()
) -> DataFrame:
    """Return each readmitted index stay with its readmission, the gap in days and any extra columns in `more`."""
    stays = with_next_stay(encounters, ["encounter_id", "provider_id"])
    return stays.filter(readmitted_within(days)).selectExpr(
        "encounter_id",
        "patient_id",
        "provider_id",
        "next_stay.encounter_id AS next_encounter_id",
        "next_stay.provider_id AS next_provider_id",
        "gap_days",
        *more,
    )


def readmission_windows_by_payer(
    encounters: DataFrame,
    dim_payer: DataFrame,
    windows: Sequence[int] = WINDOWS_IN_DAYS,
) -> DataFrame:
    """Compute readmission rate and cost per window, attributed to the index stay's payer."""
    stays = with_next_stay(encounters, ["total_claim_cost"])
    is_readmitted = readmitted_within("window_days")
    per_payer = aggregate(
        stays.selectExpr(
            "*", f"explode(array({', '.join(map(str, windows))})) AS window_days"
        ),
        ["payer_id", "window_days"],
        stays="count(*)",
        returns=f"count_if({is_readmitted})",
        cost=total(f"IF({is_readmitted}, next_stay.total_claim_cost, NULL)"),
    )
    return aggregate(
        with_payer_name(per_payer, dim_payer, "left"),
        ["payer_name", "window_days"],
        discharges="sum(stays)",
        readmissions="sum(returns)",
        readmission_rate="sum(returns) / sum(stays)",
        return_cost=f"coalesce({total('cost')}, 0)",
    )


def readmission_by_condition(fact: DataFrame, conditions: DataFrame) -> DataFrame:
    """Compute the stay count, readmission rate and ratio to the overall rate per diagnosis code."""
    stays = filter_by_class(fact, "inpatient").selectExpr(
        "encounter_id", "readmitted_30d", "length_of_stay_days"
    )
    codes = drop_null_rows(conditions, ["encounter_id", "snomed_code"]).selectExpr(
        "encounter_id", "snomed_code"
    )
    per_code = aggregate(
        lookup_join(codes.distinct(), stays, "encounter_id", "inner"),
        ["snomed_code"],
        stays="count(*)",
        readmissions="sum(readmitted_30d)",
        avg_los_days=mean("length_of_stay_days"),
    )
    return per_code.withColumn(
        "overall_rate", stays.selectExpr("avg(readmitted_30d)").scalar()
    ).selectExpr(
        "snomed_code",
        "stays",
        "readmissions",
        "readmissions / stays AS readmission_rate",
        "try_divide(readmissions / stays, overall_rate) AS rate_ratio",
        "avg_los_days",
    )


def readmission_chains(fact: DataFrame) -> DataFrame:
    """Merge a patient's consecutive stays linked by readmissions into one row per episode."""
    sort_key = f"struct({', '.join(ENCOUNTER_ORDER)})"
    stays = filter_by_class(fact, "inpatient").selectExpr(
        "*", f"{sort_key} AS opening", f"{sort_key} AS closing", "1L AS stays"
    )
    aggregations = {
        "opening": "min(opening)",
        "closing": "max(closing)",
        "stop_ts": "max(stop_ts)",
        "stays": "sum(stays)",
        "total_claim_cost": total("total_claim_cost"),
    }
    episodes = merge_runs(
        stays,
        aggregations,
        keys=["patient_id"],
        order=ENCOUNTER_ORDER,
        closes="readmitted_30d = 0",
    )
    return episodes.selectExpr(
        "opening.encounter_id AS first_encounter_id",
        "closing.encounter_id AS last_encounter_id",
        "patient_id",
        "opening.start_ts",
        "stop_ts",
        "stays",
        "total_claim_cost AS total_cost",
    )


def risk_adjusted_readmissions(
    fact: DataFrame,
    dim_patient: DataFrame,
    strata: Sequence[str] = ("age_group", "gender"),
) -> DataFrame:
    """Compare observed and expected readmissions per organization, adjusted for patient mix.

    Uses indirect standardisation: each stay's expected readmission rate is its stratum's overall rate.
    """
    stays = lookup_join(
        filter_by_class(fact, "inpatient"),
        dim_patient.selectExpr("patient_id", *strata),
        "patient_id",
    )
    counts = aggregate(
        stays,
        ["organization_id", *strata],
        stays="count(*)",
        returns="sum(readmitted_30d)",
    )
    # Serialize the stratum as JSON to get a null-safe join key.
    stratum_counts = materialize(
        counts.selectExpr("*", f"to_json(struct({', '.join(strata)})) AS stratum")
    )
    stratum_rates = aggregate(
        stratum_counts, ["stratum"], rate="sum(returns) / sum(stays)"
    )
    per_organization = aggregate(
        lookup_join(stratum_counts, stratum_rates, "stratum"),
        ["organization_id"],
        discharges="sum(stays)",
        observed="sum(returns)",
        expected="sum(stays * rate)",
    )
    return per_organization.selectExpr(
        "*", "try_divide(observed, expected) AS observed_to_expected"
    )


def post_discharge_followup(stays: DataFrame, encounters: DataFrame) -> DataFrame:
    """Find the patient's first routine visit at or after each inpatient discharge.

    The fact table can be passed as both arguments. Discharges and visits are unioned into one timeline per
    patient and scanned in reverse order, which avoids a range join.
    """
    discharges = drop_null_rows(
        filter_by_class(stays, "inpatient"), ["stop_ts"]
    ).selectExpr(
        "encounter_id",
        "patient_id",
        "readmitted_30d",
        "stop_ts AS moment",
        "false AS is_visit",
    )
    visits = filter_by_class(encounters, *ROUTINE_CLASSES).selectExpr(
        "encounter_id", "patient_id", "start_ts AS moment", "true AS is_visit"
    )
    timeline = with_running_aggregate(
        union_all(discharges, visits),
        "followup",
        "min",
        "IF(is_visit, struct(moment, encounter_id), NULL)",
        keys=["patient_id"],
        order=["moment", "is_visit", "encounter_id"],
        descending=True,
    )
    return timeline.filter("NOT is_visit").selectExpr(
        "encounter_id",
        "patient_id",
        "readmitted_30d",
        "followup.encounter_id AS followup_encounter_id",
        f"{days_between('moment', 'followup.moment')} AS days_to_followup",
    )


def hidden_readmissions(
    encounters: DataFrame, identity_clusters: DataFrame
) -> DataFrame:
    """Find readmissions left unflagged because they were recorded under another ID for the same person.

    `identity_clusters` is the output of `patient_identity_clusters`. Only persons with multiple IDs are checked.
    """
    linked_ids = identity_clusters.filter("person_size > 1").selectExpr(
        "patient_id", "person_id"
    )
    flagged = flag_readmitted_stays(
        lookup_join(
            filter_by_class(encounters, "inpatient"), linked_ids, "patient_id", "inner"
        )
    )
    by_person = flagged.withColumnRenamed(
        "patient_id", "recorded_as"
    ).withColumnRenamed("person_id", "patient_id")
    stays = with_next_stay(by_person, ["encounter_id", "recorded_as"])
    return stays.filter(
        f"readmitted_30d = 0 AND {readmitted_within(READMISSION_DAYS)}"
    ).selectExpr(
        "encounter_id",
        "patient_id AS person_id",
        "recorded_as AS patient_id",
        "next_stay.encounter_id AS next_encounter_id",
        "next_stay.recorded_as AS next_patient_id",
        "gap_days",
    )

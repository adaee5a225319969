"""Cost analysis by patient, patient percentile and procedure."""

from pyspark.sql import DataFrame

from carelake.functions.amounts import total
from carelake.operators.grouping import aggregate
from carelake.operators.joins import lookup_join
from carelake.operators.ranking import exact_median, compute_rank_ranges
from carelake.sources.scratch import materialize


def patient_cost_summary(
    dim_patient: DataFrame,
    fact: DataFrame,
    conditions: DataFrame,
    procedures: DataFrame,
) -> DataFrame:
    """Summarize lifetime utilization, cost, diagnoses and procedures for each patient in `dim_patient`.

    Each table is aggregated to one row per patient before joining to avoid join fan-out.
    """
    utilization = aggregate(
        fact,
        ["patient_id"],
        encounters="count(*)",
        inpatient_stays="count_if(encounter_class = 'inpatient')",
        er_visits="count_if(encounter_class = 'emergency')",
        readmissions="sum(readmitted_30d)",
        total_cost=total("total_claim_cost"),
        out_of_pocket=total("patient_out_of_pocket"),
        last_start_ts="max(start_ts)",
    )
    condition_counts = aggregate(
        conditions, ["patient_id"], conditions="count(DISTINCT snomed_code)"
    )
    procedure_counts = aggregate(procedures, ["patient_id"], procedure_lines="count(*)")
    summary = dim_patient.selectExpr("patient_id", "age_group")
    for per_patient in (utilization, condition_counts, procedure_counts):
        summary = summary.join(per_patient, "patient_id", "left")
    return summary.fillna(0)


def cost_concentration(fact: DataFrame) -> DataFrame:
    """Compute claim cost and cumulative cost share per patient percentile, highest cost first.

    Rank r of n falls in percentile ceil(100 r / n). Patients tied on cost share a rank range, which is
    split at percentile boundaries, so the result does not depend on tie-breaking.
    """
    per_patient = aggregate(
        fact, ["patient_id"], cost=f"coalesce({total('total_claim_cost')}, 0)"
    )
    first_pct, last_pct = (
        f"int((100 * {rank} - 1) DIV group_size + 1)"
        for rank in ("first_rank", "last_rank")
    )
    split_ranges = (
        compute_rank_ranges(per_patient, "cost", descending=True)
        .selectExpr("*", f"explode(sequence({first_pct}, {last_pct})) AS percentile")
        .selectExpr(
            "percentile",
            "cost",
            """least(last_rank, percentile * group_size DIV 100)
               - greatest(first_rank - 1, (percentile - 1) * group_size DIV 100) AS members""",
        )
        .filter("members > 0")
    )
    percentiles = aggregate(
        split_ranges,
        ["percentile"],
        patients="sum(members)",
        spent=total("cost * members"),
        min_cost="min(cost)",
    )
    return percentiles.selectExpr(
        "percentile",
        "patients",
        "spent AS total_cost",
        "min_cost",
        f"try_divide({total('spent', 'OVER (ORDER BY percentile)')}, {total('spent', 'OVER ()')}) AS cumulative_share",
    )


def procedure_cost_by_class(procedures: DataFrame, encounters: DataFrame) -> DataFrame:
    """Compute volume, total cost and exact median cost per procedure code and encounter class."""
    encounter_lookup = encounters.selectExpr(
        "encounter_id", "patient_id", "encounter_class"
    )
    procedure_costs = procedures.selectExpr(
        "encounter_id", "procedure_code", "base_cost"
    )
    line_items = materialize(
        lookup_join(procedure_costs, encounter_lookup, "encounter_id", "inner")
    )
    keys = ["procedure_code", "encounter_class"]
    # Each encounter has one patient, so pre-aggregating by encounter leaves only one distinct count.
    per_encounter = aggregate(
        line_items,
        [*keys, "encounter_id", "patient_id"],
        lines="count(*)",
        cost=total("base_cost"),
    )
    volumes = aggregate(
        per_encounter,
        keys,
        procedure_lines="sum(lines)",
        encounters="count(*)",
        patients="count(DISTINCT patient_id)",
        total_cost=total("cost"),
    )
    # Wrap the code and class in a struct to make the join null-safe.
    join_key = f"struct({', '.join(keys)}) AS _group"
    medians = exact_median(line_items, "base_cost", keys, "median_cost").selectExpr(
        join_key, "median_cost"
    )
    return (
        volumes.selectExpr(join_key, "*").join(medians, "_group", "left").drop("_group")
    )

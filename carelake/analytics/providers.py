"""Patient flow between providers and continuity of care."""

from pyspark.sql import DataFrame

from carelake.operators.graph import pagerank
from carelake.operators.grouping import aggregate
from carelake.operators.quality import drop_null_rows
from carelake.plans.gold import ROUTINE_CLASSES, filter_by_class, with_next_encounter


def provider_flow_rank(encounters: DataFrame, iterations: int = 20) -> DataFrame:
    """Rank providers by PageRank, using a patient's consecutive encounters at different providers as edges."""
    visits = with_next_encounter(
        drop_null_rows(encounters, ["provider_id"]), "next_visit", ["provider_id"]
    )
    edges = visits.selectExpr(
        "provider_id AS source",
        "nullif(next_visit.provider_id, provider_id) AS target",
        "1 AS weight",
    )
    return pagerank(edges, iterations).toDF(
        "provider_id", "moves_in", "moves_out", "score"
    )


def continuity_of_care(encounters: DataFrame, min_visits: int = 3) -> DataFrame:
    """Compute continuity-of-care metrics over each patient's routine visits.

    `usual_provider_share` is the share of visits to the most visited provider. `continuity_index` is the
    Bice-Boxerman index: the probability that two of the patient's visits were with the same provider.
    """
    routine_visits = drop_null_rows(
        filter_by_class(encounters, *ROUTINE_CLASSES), ["provider_id"]
    )
    per_provider = aggregate(
        routine_visits, ["patient_id", "provider_id"], seen="count(*)"
    )
    per_patient = aggregate(
        per_provider,
        ["patient_id"],
        visits="sum(seen)",
        providers="count(*)",
        usual_provider_id="min(struct(-seen, provider_id)).provider_id",
        usual_provider_share="max(seen) / sum(seen)",
        continuity_index="try_divide(sum(double(seen) * (seen - 1)), double(sum(seen)) * (sum(seen) - 1))",
    )
    return per_patient.filter(f"visits >= {min_visits}")

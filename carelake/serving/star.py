"""Denormalize the fact table by joining its dimensions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.joins import lookup_join


def star_join(
    fact_df: DataFrame,
    *,
    dim_patient: DataFrame | None = None,
    dim_provider: DataFrame | None = None,
    dim_payer: DataFrame | None = None,
    dim_date: DataFrame | None = None,
) -> DataFrame:
    """Left join the given dimensions. No fact is dropped or duplicated; unmatched facts get null attributes.

    Conflicting column names are prefixed with `patient_` or `provider_`. `known_provider_id` is the
    dimension-side join key, so it is null for providers missing from the dimension.
    """
    star_df = fact_df
    if dim_patient is not None:
        patients = dim_patient.withColumnsRenamed(
            {name: f"patient_{name}" for name in ("city", "state")}
        )
        star_df = lookup_join(star_df, patients, "patient_id")
    if dim_provider is not None:
        rename_map = {
            name: f"provider_{name}" for name in ("organization_id", "city", "state")
        }
        providers = dim_provider.withColumnsRenamed(rename_map).selectExpr(
            "*", "provider_id AS known_provider_id"
        )
        star_df = lookup_join(star_df, providers, "provider_id")
    if dim_payer is not None:
        star_df = lookup_join(star_df, dim_payer, "payer_id")
    if dim_date is not None:
        # With at most one row per day, this is the only dimension that is always small enough to broadcast.
        calendar = F.broadcast(dim_date.withColumnRenamed("date_key", "start_date_key"))
        star_df = star_df.join(calendar, "start_date_key", "left")
    return star_df

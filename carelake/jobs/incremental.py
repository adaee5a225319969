"""Incrementally update silver and gold from a single bronze load, with the same result as a full rebuild.

The load must be at least as recent as every load already applied. Applying it is idempotent.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import utc_month
from carelake.functions.text import is_in
from carelake.operators.quality import drop_null_rows
from carelake.plans import gold, silver
from carelake.plans.incremental import FactChanges, merge_patients
from carelake.plans.warehouse import StoredWarehouse, dimensions
from carelake.session import run_concurrently
from carelake.sources.lake import Lake
from carelake.sources.layouts import INPATIENT_FILTER
from carelake.sources.scratch import materialize

_UPSERT_KEYS = {
    "conditions": ("patient_id", "encounter_id", "snomed_code"),
    "providers": ("provider_id",),
    "payers": ("payer_id",),
}


def _latest_encounters(lake: Lake, load_id: str) -> DataFrame:
    raw_encounters = StoredWarehouse(lake).delivered("encounters", load_id)
    return materialize(
        silver.get_latest_records(
            drop_null_rows(raw_encounters, ["id"]), few_repeats=True
        )
    )


def update_silver(lake: Lake, load_id: str, run_ts: datetime) -> None:
    """Apply a load to silver: merge patients, upsert keyed tables, add procedures and rebuild the DQ summary."""
    warehouse = StoredWarehouse(lake)

    def update_table(name: str) -> None:
        table = lake.table("silver", name)
        if name == "patients":
            merge_patients(table, warehouse.delivered(name, load_id), run_ts)
        elif name == "encounters":
            latest = _latest_encounters(lake, load_id)
            table.upsert(
                silver.validate_encounters(latest),
                latest.selectExpr("id AS encounter_id"),
            )
            lake.replace_table(silver.dq_summary(table.read()), "silver", "dq_summary")
        elif name == "procedures":
            table.replace(warehouse.procedures_by_ingestion(load_id), partitions=())
        else:
            updates = materialize(
                silver.CLEANERS[name](warehouse.delivered(name, load_id))
            )
            table.upsert(updates, updates.select(*_UPSERT_KEYS[name]))

    run_concurrently(lake.spark, update_table, ["patients", *silver.CLEANERS])


def update_gold(lake: Lake, load_id: str, as_of: date) -> None:
    """Update the fact table and its aggregates, and rebuild the dimensions. Silver must be updated first.

    Utilization is recomputed for affected months only, and readmissions from inpatient stays only. Distinct
    patient counts per diagnosis cover the full history, so that aggregate scans two columns of the whole fact table.
    """
    fact = lake.table("gold", "fact_encounters")
    warehouse = StoredWarehouse(lake)
    changes = FactChanges.of(fact, _latest_encounters(lake, load_id))

    affected_months = (
        changes.touched().selectExpr(f"{utc_month('start_ts')} AS month").distinct()
    )
    # Recomputing a month needs every encounter class, so read both partitions of its period even if one is unchanged.
    affected_periods = {
        partition.rpartition("_period=")[2]
        for partition in fact.partitions_of(changes.touched())
    }
    period_facts = changes.preview(fact.read(where=is_in("_period", affected_periods)))
    facts_with_month = period_facts.selectExpr("*", f"{utc_month('start_ts')} AS month")
    affected_month_facts = facts_with_month.join(
        F.broadcast(affected_months), "month", "left_semi"
    )
    utilization = lake.table("gold", "agg_utilization_monthly")
    utilization.upsert(
        gold.agg_utilization_monthly(affected_month_facts.drop("month")),
        affected_months,
        utilization.partitions(),
    )
    conditions = warehouse.silver("conditions")
    rebuilt_tables = {
        **dimensions(warehouse, as_of),
        "agg_readmission_30d": gold.agg_readmission_30d(
            changes.preview(fact.read(where=INPATIENT_FILTER))
        ),
        "agg_cost_by_condition": gold.agg_cost_by_condition(
            conditions, changes.preview(fact.read())
        ),
    }
    lake.replace_tables("gold", rebuilt_tables)
    # Write the fact table last so that a run resumed before this point detects the same changes.
    changes.apply()

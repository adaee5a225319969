"""Refresh pipeline stages. Each can run independently, since they share state only through the lake."""

import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from carelake.plans import gold, silver
from carelake.plans.incremental import merge_patients
from carelake.plans.warehouse import StoredWarehouse, Warehouse, dimensions
from carelake.schemas import SOURCE_TABLES
from carelake.serving.kpi import kpi_payload, write_kpi_document
from carelake.serving.narrative import Narrator
from carelake.serving.summary_log import publish_summary
from carelake.session import run_concurrently
from carelake.sources.bronze import append_bronze, check_appendable, with_lineage
from carelake.sources.deliveries import (
    RawTables,
    get_load_dates_by_table,
    filter_loaded_on,
)
from carelake.sources.lake import Lake
from carelake.sources.landing import land_loads, land_snapshot, scan_landing

log = logging.getLogger(__name__)


def run_landing(lake: Lake, deliveries: RawTables, run_date: date | None) -> list[date]:
    """Land one run date, or all load dates if `run_date` is `None`, and return the dates landed.

    Every table gets a partition folder for each date, with a header-only file if it has no rows for that date.
    """
    landing_path = lake.path("landing")

    def land_partition(partition: tuple[str, date]) -> None:
        table, day = partition
        land_snapshot(
            filter_loaded_on(deliveries[table], day).drop("ingest_date"),
            landing_path,
            table,
            day,
        )

    if run_date is not None:
        run_concurrently(
            lake.spark, land_partition, [(table, run_date) for table in deliveries]
        )
        return [run_date]

    dates_by_table = get_load_dates_by_table(deliveries)
    run_dates = set().union(*dates_by_table.values())
    empty_partitions = [
        (table, day)
        for table in deliveries
        for day in run_dates - dates_by_table[table]
    ]
    run_concurrently(
        lake.spark,
        lambda table: land_loads(deliveries[table], landing_path, table),
        deliveries,
    )
    run_concurrently(lake.spark, land_partition, empty_partitions)
    return sorted(run_dates)


def run_bronze(
    lake: Lake,
    run_date: date | None,
    clock: datetime,
    tables: Sequence[str] = SOURCE_TABLES,
    load_id: str | None = None,
) -> dict[str, int]:
    """Append one landed run date to bronze, or all dates if `None`, and return the appended row count per table.

    The folders and columns of all tables are validated before anything is written. A rerun appends the rows
    again, but retries with the same `load_id` are idempotent.
    """

    def prepare_load(table: str) -> DataFrame:
        load_df = with_lineage(
            scan_landing(lake.spark, lake.path("landing"), table, run_date),
            run_date,
            clock,
        )
        check_appendable(load_df, lake.path("bronze", table))
        return load_df

    loads = run_concurrently(lake.spark, prepare_load, tables)

    def append_table(table: str) -> int:
        row_count = append_bronze(loads[table], lake.path("bronze", table), load_id)
        log.info("Appended %d rows to bronze.%s", row_count, table)
        return row_count

    return run_concurrently(lake.spark, append_table, tables)


def ingest_archive(lake: Lake, archive: RawTables, clock: datetime) -> None:
    """Append every row of a Parquet archive to bronze as is, bypassing the landing zone."""

    def append_table(table: str) -> None:
        source_df = archive[table].selectExpr(
            "*", "_metadata.file_path AS _source_file"
        )
        append_bronze(with_lineage(source_df, None, clock), lake.path("bronze", table))

    run_concurrently(lake.spark, append_table, archive)


def run_silver(
    lake: Lake, clock: datetime, on_merged: Callable[[], None] | None = None
) -> None:
    """Merge the patient history, then rebuild the other silver tables from all of bronze."""
    warehouse = StoredWarehouse(lake)

    def rebuild_table(name: str) -> None:
        table = lake.table("silver", name)
        if name == "procedures":
            table.replace(warehouse.procedures_by_ingestion())
        else:
            table.replace(silver.CLEANERS[name](warehouse.delivered(name)))
        if name == "encounters":
            lake.table("silver", "dq_summary").replace(silver.dq_summary(table.read()))

    merge_patients(lake.patient_history, warehouse.delivered("patients"), clock)
    if on_merged:
        on_merged()
    run_concurrently(lake.spark, rebuild_table, silver.CLEANERS)


def run_gold(lake: Lake, as_of: date, source: Warehouse | None = None) -> None:
    """Rebuild the star schema from the lake's silver tables, or those of `source`, computing ages at `as_of`.

    The aggregates read the fact table back from storage, so it is computed only once.
    """
    source = source or StoredWarehouse(lake)
    base_tables = {
        "fact_encounters": gold.fact_encounters(source.silver("encounters")),
        **dimensions(source, as_of),
    }
    fact_df = lake.replace_tables("gold", base_tables)["fact_encounters"]
    lake.replace_tables("gold", gold.aggregates(fact_df, source.silver("conditions")))


def run_summary(
    lake: Lake, clock: datetime, narrator: Narrator, once: bool = False
) -> str:
    """Write the KPI document from the gold aggregates, then log and return its narrative summary.

    If `once` is set, an entry that is already in the summary log isn't appended again.
    """
    payload = kpi_payload(**StoredWarehouse(lake).aggregates())
    return publish_summary(
        lake, write_kpi_document(lake, payload), narrator, clock, once
    )

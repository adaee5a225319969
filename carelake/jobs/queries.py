"""Job entry points. Each takes a Spark session and the directory of a source data archive.

Every job runs in a new scratch lake and returns results read back from it, so the jobs also work as a
dry run of a backfill, rerun or restart before applying it to a production lake.
"""

from collections.abc import Callable
from contextlib import suppress
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.dates import start_of_day
from carelake.functions.parsing import parse_date
from carelake.jobs import inventory, stages
from carelake.jobs.erasure import erase_patients
from carelake.jobs.refresh import PATIENT_MERGE_STEP, refresh, resume
from carelake.plans.warehouse import REPORTING_DATE, REPORTING_TIME, DerivedWarehouse
from carelake.schemas import SILVER_SCHEMAS, SOURCE_TABLES, STAR_SCHEMAS
from carelake.serving.reports import payer_mix_by_age
from carelake.serving.summary_log import append_entries
from carelake.serving.views import describe_gold_views, register_gold_views
from carelake.session import run_concurrently
from carelake.sources.deliveries import (
    RawTables,
    get_last_two_load_dates,
    filter_loaded_before,
    read_archive,
)
from carelake.sources.lake import Lake
from carelake.sources.scratch import materialize


class _StopRequested(Exception):
    """Raised to interrupt a refresh deliberately."""


def _land_all(lake: Lake, archive: RawTables) -> date:
    """Land every load and return the latest run date. An empty archive lands as a single empty load."""
    return max(
        stages.run_landing(lake, archive, None)
        or stages.run_landing(lake, archive, REPORTING_DATE)
    )


def _filter_archive_before(archive: RawTables, cutoff_date: date) -> RawTables:
    return {
        table: filter_loaded_before(df, cutoff_date) for table, df in archive.items()
    }


def _backfill_then_newest(
    lake: Lake, archive: RawTables, on_step: Callable[[str], None] | None = None
) -> None:
    """Backfill earlier loads in one refresh, then refresh the latest. `on_step` applies only to the second run."""
    previous_date, latest_date = get_last_two_load_dates(
        *archive.values(), default=REPORTING_DATE
    )
    if previous_date:
        refresh(
            lake,
            _filter_archive_before(archive, latest_date),
            None,
            start_of_day(previous_date),
            as_of=REPORTING_DATE,
        )
    refresh(
        lake,
        archive,
        latest_date,
        start_of_day(latest_date),
        as_of=REPORTING_DATE,
        on_step=on_step,
    )


def land_source_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every load as date-partitioned CSV, land the latest again, and return statistics for each folder."""
    lake = Lake.scratch(spark)
    archive = read_archive(spark, data_dir)
    run_dates = stages.run_landing(lake, archive, None)
    if run_dates:
        stages.run_landing(lake, archive, run_dates[-1])
    return inventory.describe_landing(lake, run_dates)


def bronze_ingest_run_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every load, append only the latest to bronze, and return the bronze encounters table."""
    lake = Lake.scratch(spark)
    latest_date = _land_all(lake, read_archive(spark, data_dir))
    stages.run_bronze(lake, latest_date, start_of_day(latest_date))
    return lake.read_table("bronze", "encounters")


def bronze_backfill_all_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed dates to bronze in one run, and return row counts by source folder."""
    lake = Lake.scratch(spark)
    _land_all(lake, read_archive(spark, data_dir))
    stages.run_bronze(lake, None, REPORTING_TIME)
    return inventory.describe_bronze(lake)


def silver_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the silver stage on a fully loaded bronze zone, and return statistics for its seven output tables."""
    lake = Lake.scratch(spark)
    stages.ingest_archive(lake, read_archive(spark, data_dir), REPORTING_TIME)
    stages.run_silver(lake, REPORTING_TIME)
    return inventory.describe_tables(lake, "silver", SILVER_SCHEMAS)


def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the gold stage on stored silver tables, and return statistics for its eight output tables."""
    lake = Lake.scratch(spark)
    warehouse = DerivedWarehouse(spark, data_dir)
    input_tables = ["encounters", "patients", "conditions", "providers", "payers"]
    run_concurrently(
        spark,
        lambda name: lake.table("silver", name).replace(warehouse.silver(name)),
        input_tables,
    )
    stages.run_gold(lake, REPORTING_DATE)
    return inventory.describe_tables(lake, "gold", STAR_SCHEMAS)


def gold_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine gold tables, register them as SQL views, and report each view's columns and row count."""
    lake = Lake.scratch(spark)
    warehouse = DerivedWarehouse(spark, data_dir)
    stages.run_gold(lake, REPORTING_DATE, source=warehouse)
    append_entries(lake, warehouse.gold("exec_summary"))
    register_gold_views(lake)
    return describe_gold_views(spark)


def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill an empty lake, refresh it with the latest load, and report its payer mix by age band."""
    lake = Lake.scratch(spark)
    _backfill_then_newest(lake, read_archive(spark, data_dir))
    tables = [
        lake.read_table("gold", name)
        for name in ("fact_encounters", "dim_payer", "dim_patient")
    ]
    return payer_mix_by_age(*tables)


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a refresh after the patient merge, resume it, and compare row counts before and after resuming."""
    lake = Lake.scratch(spark)
    tables = {"bronze": SOURCE_TABLES, "silver": SILVER_SCHEMAS, "gold": STAR_SCHEMAS}

    def stop_after_merge(step: str) -> None:
        if step == PATIENT_MERGE_STEP:
            raise _StopRequested

    with suppress(_StopRequested):
        _backfill_then_newest(lake, read_archive(spark, data_dir), stop_after_merge)
    counts_at_stop = inventory.count_rows(lake, tables)
    resume(lake)
    return inventory.compare_counts(
        spark,
        rows_at_stop=counts_at_stop,
        rows_at_end=inventory.count_rows(lake, tables),
    )


def refresh_same_day_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all data through silver, rerun the latest date an hour later, and compare row counts between runs."""
    lake = Lake.scratch(spark)
    archive = read_archive(spark, data_dir)
    tables = {"bronze": SOURCE_TABLES, "silver": SILVER_SCHEMAS}
    latest_date = _land_all(lake, archive)
    stages.run_bronze(lake, None, REPORTING_TIME)
    stages.run_silver(lake, REPORTING_TIME)
    counts_before = inventory.count_rows(lake, tables)

    rerun_time = REPORTING_TIME + timedelta(hours=1)
    stages.run_landing(lake, archive, latest_date)
    stages.run_bronze(lake, latest_date, rerun_time)
    stages.run_silver(lake, rerun_time)
    return inventory.compare_counts(
        spark, rows_before=counts_before, rows_after=inventory.count_rows(lake, tables)
    )


def refresh_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the earlier loads, apply the latest one incrementally, and report how each table changed."""
    lake = Lake.scratch(spark)
    archive = read_archive(spark, data_dir)
    previous_date, latest_date = get_last_two_load_dates(
        *archive.values(), default=REPORTING_DATE
    )
    if previous_date:
        refresh(
            lake,
            _filter_archive_before(archive, latest_date),
            None,
            start_of_day(previous_date),
        )
    tables = [
        (zone, name)
        for zone, names in {"silver": SILVER_SCHEMAS, "gold": STAR_SCHEMAS}.items()
        for name in names
    ]
    hashes_before = run_concurrently(
        spark,
        lambda table: materialize(inventory.row_hashes(lake.table(*table).read())),
        tables,
    )
    refresh(
        lake,
        archive,
        latest_date,
        start_of_day(latest_date),
        as_of=REPORTING_DATE,
        incremental=True,
    )
    return inventory.describe_changes(lake, hashes_before)


def patient_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a lake, erase every patient who has a death date, and compare row counts before and after."""
    lake = Lake.scratch(spark)
    archive = read_archive(spark, data_dir)
    _land_all(lake, archive)
    stages.run_bronze(lake, None, REPORTING_TIME)
    stages.run_silver(lake, REPORTING_TIME)
    stages.run_gold(lake, REPORTING_DATE)
    tables = {
        "landing": SOURCE_TABLES,
        "bronze": SOURCE_TABLES,
        "silver": SILVER_SCHEMAS,
        "gold": STAR_SCHEMAS,
    }
    counts_before = inventory.count_rows(lake, tables)

    deceased_df = archive["patients"].filter(f"{parse_date('deathdate')} IS NOT NULL")
    erase_patients(lake, deceased_df.selectExpr("id AS patient_id"))
    counts_after = inventory.count_rows(lake, tables)
    null_counts = inventory.count_null_cells(lake, tables)
    return inventory.compare_counts(
        spark,
        rows_before=counts_before,
        rows_after=counts_after,
        null_cells=null_counts,
    )

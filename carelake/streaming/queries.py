"""Streaming queries run to completion over archived loads. Each takes a session and the archive directory."""

from pyspark.sql import DataFrame, SparkSession

from carelake.plans.warehouse import REPORTING_DATE
from carelake.sources.deliveries import (
    load_dates,
    filter_loaded_before,
    filter_loaded_on,
    read_raw_table,
)
from carelake.sources.lake import Lake
from carelake.sources.landing import land_loads, land_snapshot
from carelake.sources.scratch import new_scratch_path
from carelake.streaming.bronze import ingest_landed_files
from carelake.streaming.encounters import (
    StreamingEncounters,
    StreamingReadmissions,
    StreamingUtilization,
)
from carelake.streaming.inbox import replay_loads
from carelake.streaming.live_table import StreamingTable
from carelake.streaming.patients import StreamingPatientHistory
from carelake.streaming.quality import StreamingLoadQuality


def _replay_encounters(
    spark: SparkSession, data_dir: str, table_cls: type[StreamingTable]
) -> DataFrame:
    """Replay loads into a new streaming table: the first, the latest, then the rest as late-arriving data."""
    encounters_df = read_raw_table(spark, data_dir, "encounters")
    dates = load_dates(encounters_df)
    streaming_table = table_cls(spark, new_scratch_path(spark, "stream"))
    replay_loads(
        streaming_table,
        "encounters",
        encounters_df,
        [dates[:1], dates[1:][-1:], dates[1:-1]],
    )
    return streaming_table.read()


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the earlier loads' CSV files, stop, land the latest load, restart, and return the bronze table."""
    lake = Lake.scratch(spark)
    encounters_df = read_raw_table(spark, data_dir, "encounters")
    landing_path = lake.path("landing")
    latest_date = max(load_dates(encounters_df), default=REPORTING_DATE)
    land_loads(
        filter_loaded_before(encounters_df, latest_date), landing_path, "encounters"
    )
    ingest_landed_files(lake, "encounters").awaitTermination()
    land_snapshot(
        filter_loaded_on(encounters_df, latest_date).drop("ingest_date"),
        landing_path,
        "encounters",
        latest_date,
    )
    ingest_landed_files(lake, "encounters").awaitTermination()
    return lake.read_table("bronze", "encounters")


def stream_silver_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver encounters by upserting loads that arrive out of order."""
    return _replay_encounters(spark, data_dir, StreamingEncounters)


def stream_utilization_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly utilization, adding new encounters and retracting those superseded by corrections."""
    return _replay_encounters(spark, data_dir, StreamingUtilization)


def stream_readmissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the 30-day readmissions table, retracting rows invalidated by late or corrected stays."""
    return _replay_encounters(spark, data_dir, StreamingReadmissions)


def stream_load_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running counts per load of the encounter rows that fail data quality checks."""
    return _replay_encounters(spark, data_dir, StreamingLoadQuality)


def stream_patient_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the address history by merging the first load, all intermediate loads together, then the latest."""
    patients_df = read_raw_table(spark, data_dir, "patients")
    dates = load_dates(patients_df)
    streaming_table = StreamingPatientHistory(spark, new_scratch_path(spark, "stream"))
    replay_loads(
        streaming_table,
        "patients",
        patients_df,
        [dates[:1], dates[1:-1], dates[1:][-1:]],
    )
    return streaming_table.read()

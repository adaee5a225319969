"""Streaming ingestion of landed files into bronze."""

from pyspark.sql.streaming import StreamingQuery

from carelake.schemas import SOURCE_COLUMNS, STRING, record
from carelake.sources import files
from carelake.sources.bronze import STREAM_LOG, has_loads, with_source_date
from carelake.sources.lake import Lake
from carelake.sources.landing import (
    CSV_READ_OPTIONS,
    LANDED_FILE_GLOB,
    folder_date_expr,
)
from carelake.streaming.live_table import get_trigger_options


def ingest_landed_files(
    lake: Lake, table: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append each landed CSV file of a table to bronze exactly once, even across restarts.

    File headers must match `SOURCE_COLUMNS`, in order. Each row's run date comes from its landing
    partition. A bronze table is written either by this stream or by the batch refresh, never both.
    """
    spark = lake.spark
    bronze_path = lake.path("bronze", table)
    if has_loads(spark, bronze_path) and not files.exists(
        spark, f"{bronze_path}/{STREAM_LOG}"
    ):
        raise ValueError(
            f"{bronze_path} holds batch loads, which a stream's file list would hide."
        )
    landed_df = (
        spark.readStream.schema(record(**dict.fromkeys(SOURCE_COLUMNS[table], STRING)))
        .options(
            **CSV_READ_OPTIONS,
            recursiveFileLookup=True,
            pathGlobFilter=LANDED_FILE_GLOB,
            maxFileAge="36500d",
        )
        .csv(lake.path("landing", table))
    )
    with_lineage_df = landed_df.selectExpr(
        "*",
        "_metadata.file_path AS _source_file",
        "current_timestamp() AS _ingest_ts",
        f"{folder_date_expr('_metadata.file_path')} AS _run_date",
    )
    return (
        with_source_date(with_lineage_df)
        .writeStream.partitionBy("_run_date", "_source_date")
        .option("checkpointLocation", lake.path("live", f"bronze_{table}", "progress"))
        .trigger(**get_trigger_options(trigger_interval))
        .start(bronze_path, format="parquet")
    )

"""Streaming from an inbox: a directory where the raw rows of one source table arrive as Parquet files."""

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.dates import date_literal
from carelake.schemas import RAW_SCHEMAS
from carelake.sources.files import PARQUET_OPTIONS
from carelake.streaming.live_table import StreamingTable


def read_inbox_stream(
    spark: SparkSession, inbox_path: str, table: str, max_batch_bytes: int | None = None
) -> DataFrame:
    """Read an inbox as a stream. `max_batch_bytes` may split a load, which patient history doesn't support."""
    rate_limit_options = (
        {"maxBytesPerTrigger": max_batch_bytes} if max_batch_bytes else {}
    )
    return (
        spark.readStream.schema(RAW_SCHEMAS[table])
        .options(maxFileAge="36500d", **rate_limit_options)
        .parquet(inbox_path)
    )


def replay_loads(
    streaming_table: StreamingTable,
    table: str,
    archive_df: DataFrame,
    date_groups: Iterable[Sequence[date]],
) -> None:
    """Replay archived loads into a streaming table, one group of load dates at a time.

    The query stops after each group and restarts from its checkpoint, as a scheduled job would.
    """
    inbox_path = f"{streaming_table.folder}/inbox"
    for dates in filter(None, date_groups):
        loads_df = archive_df.filter(
            f"ingest_date IN ({', '.join(map(date_literal, dates))})"
        )
        loads_df.write.mode("append").options(**PARQUET_OPTIONS).parquet(inbox_path)
        streaming_table.follow(
            read_inbox_stream(archive_df.sparkSession, inbox_path, table)
        ).awaitTermination()

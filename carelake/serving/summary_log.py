"""The append-only log of management summaries, `gold/exec_summary`."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.dates import time_literal
from carelake.functions.text import text_literal
from carelake.operators.grouping import aggregate
from carelake.schemas import SUMMARY_LOG_SCHEMA
from carelake.serving.narrative import Narrator
from carelake.sources.lake import Lake


def append_entries(lake: Lake, entries: DataFrame) -> None:
    """Conform entries to the log schema and append them; existing entries are never modified."""
    entries.to(SUMMARY_LOG_SCHEMA).write.mode("append").parquet(
        lake.path("gold", "exec_summary")
    )


def append_summary(
    lake: Lake, generated_at: datetime, model: str, summary: str
) -> None:
    """Append a single summary to the log."""
    entry = lake.spark.sql(f"SELECT {time_literal(generated_at)} AS generated_at")
    append_entries(
        lake, entry.withColumns({"model": F.lit(model), "summary": F.lit(summary)})
    )


def publish_summary(
    lake: Lake,
    kpi_document: DataFrame,
    narrator: Narrator,
    generated_at: datetime,
    skip_if_exists: bool = False,
) -> str:
    """Generate a summary from the single-row KPI document, append it to the log and return its text.

    With `skip_if_exists`, return the logged summary instead if one has the same model and timestamp.
    """
    if skip_if_exists and lake.has_table("gold", "exec_summary"):
        predicate = f"generated_at = {time_literal(generated_at)} AND model = {text_literal(narrator.model)}"
        if existing_entry := lake.read_table("gold", "exec_summary", predicate).first():
            return existing_entry.summary
    summary = narrator.write(kpi_document.first().asDict(recursive=True))
    append_summary(lake, generated_at, narrator.model, summary)
    return summary


def get_latest_summary(log_df: DataFrame) -> DataFrame:
    """Return one row with the latest timestamp and summary (greatest text on ties), or nulls if the log is empty."""
    return aggregate(
        log_df, [], newest="max(struct(generated_at, summary))"
    ).selectExpr("newest.*")

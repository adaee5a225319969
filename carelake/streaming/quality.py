"""Data quality monitoring for incoming encounter rows."""

from pyspark.sql import DataFrame

from carelake.operators.grouping import aggregate
from carelake.plans.silver import (
    ENCOUNTER_FIELDS,
    ENCOUNTER_QUALITY_RULES,
    parse_encounters,
)
from carelake.schemas import DATE, LONG, record
from carelake.sources.scratch import materialize
from carelake.streaming.live_table import StreamingTable

DEFECT_PREDICATES = {
    "missing_id_rows": "encounter_id IS NULL",
    "missing_patient_rows": "patient_id IS NULL",
    "bad_start_rows": "start_ts IS NULL",
    "negative_cost_rows": ENCOUNTER_QUALITY_RULES["dq_negative_cost"],
    "stop_before_start_rows": ENCOUNTER_QUALITY_RULES["dq_stop_before_start"],
}


def load_quality(raw_df: DataFrame) -> DataFrame:
    """Count total rows and rows with each defect per load, including duplicates. Accepts batch or streaming input."""
    parsed_df = parse_encounters(raw_df, list(ENCOUNTER_FIELDS), keep=["ingest_date"])
    count_exprs = {
        name: f"count_if({predicate})" for name, predicate in DEFECT_PREDICATES.items()
    }
    return aggregate(parsed_df, ["ingest_date"], raw_rows="count(*)", **count_exprs)


class StreamingLoadQuality(StreamingTable):
    """Running `load_quality` counts. The state store holds one row per load."""

    schema = record(
        ingest_date=DATE, raw_rows=LONG, **dict.fromkeys(DEFECT_PREDICATES, LONG)
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return load_quality(stream_df)

    def apply(self, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        self.table.upsert(
            batch_df, batch_df.select("ingest_date"), self.table.partitions()
        )

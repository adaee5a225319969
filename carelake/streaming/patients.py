"""Patient address history, updated incrementally as loads arrive."""

from pyspark.sql import DataFrame

from carelake.plans.incremental import merge_observations
from carelake.plans.silver import build_patient_observations
from carelake.schemas import SILVER_SCHEMAS
from carelake.sources.deliveries import load_dates
from carelake.sources.layouts import PARTITION_BY_CLOSING_MONTH
from carelake.streaming.live_table import StreamingTable


class StreamingPatientHistory(StreamingTable):
    """SCD Type 2 address history. Loads must arrive complete and in order; a micro-batch may contain several.

    Effective dates come from the load date, never from processing time.
    """

    schema = SILVER_SCHEMAS["patients"]
    layout = PARTITION_BY_CLOSING_MONTH

    def apply(self, batch_df: DataFrame) -> None:
        if dates := load_dates(batch_df):
            merge_observations(
                self.table,
                build_patient_observations(batch_df),
                dates[0],
                replayed=True,
            )

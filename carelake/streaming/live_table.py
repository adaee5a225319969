"""Base class and trigger options for tables maintained by a streaming query."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from carelake.sources.table import SINGLE_PARTITION, PartitionedTable


def get_trigger_options(trigger_interval: str | None) -> dict:
    """Return trigger options for an interval such as "1 minute". With `None`, process available data and stop."""
    return (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )


class StreamingTable(ABC):
    """A table that a streaming query updates one micro-batch at a time.

    State between micro-batches is kept in Spark's state store, and every write is an upsert, so retrying a
    failed micro-batch is idempotent. The query's checkpoint and state are stored in the same directory
    as the tables, and must be retained or deleted together with them.
    """

    schema: StructType
    layout: Mapping[str, str] = SINGLE_PARTITION
    clustered_by: Sequence[str] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = PartitionedTable(
            spark, f"{folder}/table", self.schema, self.layout, self.clustered_by
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Transform the stream before it is passed to `foreachBatch`."""
        return stream_df

    @abstractmethod
    def apply(self, batch_df: DataFrame) -> None:
        """Update the table with one micro-batch of prepared rows."""

    def follow(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of raw rows, resuming from the checkpoint if one exists."""
        return (
            self.prepare(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(lambda batch_df, _: self.apply(batch_df))
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**get_trigger_options(trigger_interval))
            .start()
        )

    def read(self) -> DataFrame:
        """Read the table as of the latest micro-batch."""
        return self.table.read()

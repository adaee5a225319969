"""A partitioned Parquet table that is updated through Spark's dynamic partition overwrite."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from carelake.functions.text import is_in
from carelake.operators.joins import matching, not_matching, union_all
from carelake.schemas import STRING, record
from carelake.sources import files

# Spark only stages overwrites for partitioned tables, so otherwise unpartitioned tables use a constant partition.
SINGLE_PARTITION = {"_part": "'all'"}

# Partitions identified by their relative paths, such as "_stay=true/_period=202501".
Partitions = Collection[str]


@dataclass(frozen=True)
class PartitionedTable:
    """A table at `path`, partitioned by hidden string columns that `layout` defines. One writer at a time.

    Spark writes new partitions to a staging directory and commits them once every task has succeeded. A
    failed write therefore leaves existing data readable, and a write may read the data that it overwrites.

    Writes don't shuffle: each task writes one file per partition, sorted by `clustered_by`.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    layout: Mapping[str, str] = field(default_factory=SINGLE_PARTITION.copy)
    clustered_by: Sequence[str] = ()

    def partitions(self) -> set[str]:
        """Return the names of the existing partitions."""
        return set(self._stored())

    def partitions_of(self, rows: DataFrame) -> set[str]:
        """Return the partitions that `rows` belong to. Only partition names are collected to the driver."""
        return {
            name
            for (name,) in self._placed(rows)
            .selectExpr(self._name)
            .distinct()
            .collect()
        }

    def scan(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the given partitions (all by default), including the hidden partition columns."""
        if self.schema is None:
            df = self.spark.read.parquet(self.path)
        else:
            reader = self.spark.read.schema(
                StructType(
                    [*self.schema, *record(**dict.fromkeys(self.layout, STRING))]
                )
            )
            df = (
                reader.parquet(self.path)
                if files.exists(self.spark, self.path)
                else reader.parquet().limit(0)
            )
        return (
            df
            if partitions is None
            else df.filter(is_in(self._name, sorted(partitions)))
        )

    def read(
        self, partitions: Partitions | None = None, where: str = "true"
    ) -> DataFrame:
        """Read the rows matching `where`, which may reference partition columns. An unwritten table is empty."""
        return self.scan(partitions).filter(where).drop(*self.layout)

    def replace(self, rows: DataFrame, partitions: Partitions | None = None) -> None:
        """Overwrite the given partitions (all by default) with `rows`, plus any others that `rows` belong to."""
        partition_dirs = self._stored()
        observation = Observation()
        observed_df = self._placed(rows).observe(
            observation, F.expr(f"collect_set({self._name}) AS folders")
        )
        sorted_df = observed_df.sortWithinPartitions(*self.layout, *self.clustered_by)
        writer = sorted_df.write.options(
            **files.PARQUET_OPTIONS, partitionOverwriteMode="dynamic"
        )
        writer.parquet(self.path, "overwrite", list(self.layout))

        # Dynamic overwrite skips partitions that receive no rows, so truncate those explicitly.
        # A table with no partitions gets an empty one to preserve its schema.
        written_partitions = set(observation.get.get("folders") or ())
        stale_dirs = [
            partition_dirs[name]
            for name in partition_dirs.keys() - written_partitions
            if partitions is None or name in partitions
        ]
        for partition_dir in (
            stale_dirs
            if partition_dirs or written_partitions
            else ["/".join(f"{column}=all" for column in self.layout)]
        ):
            observed_df.drop(*self.layout).limit(0).write.parquet(
                f"{self.path}/{partition_dir}", mode="overwrite"
            )

    def upsert(
        self, rows: DataFrame, keys_df: DataFrame, partitions: Partitions | None = None
    ) -> None:
        """Replace all existing rows that match a key in `keys_df` with `rows`. The operation is idempotent.

        Only the `partitions` containing the old and new rows are rewritten. If they aren't provided, they are
        found by scanning the key columns.
        """
        if partitions is None:
            partitions = self.partitions_of(
                union_all(self._placed(rows), self.locate(keys_df))
            )
        unchanged_df = not_matching(self.scan(partitions), keys_df, keys_df.columns)
        self.replace(unchanged_df.unionByName(self._placed(rows)), partitions)

    def locate(self, keys_df: DataFrame) -> DataFrame:
        """Return the partition columns of the existing rows that match a key in `keys_df`."""
        return matching(self.scan(), keys_df, keys_df.columns).select(*self.layout)

    def _stored(self) -> dict[str, str]:
        """Map each partition name to its relative directory, in which Spark has escaped special characters."""
        partition_paths = files.find(
            self.spark,
            "/".join([self.path, *(f"{column}=*" for column in self.layout)]),
        )
        partition_dirs = (
            "/".join(path.split("/")[-len(self.layout) :]) for path in partition_paths
        )
        return {
            unquote(partition_dir): partition_dir for partition_dir in partition_dirs
        }

    @property
    def _name(self) -> str:
        return " || '/' || ".join(f"'{column}=' || {column}" for column in self.layout)

    def _placed(self, rows: DataFrame) -> DataFrame:
        missing_columns = {
            column: expr
            for column, expr in self.layout.items()
            if column not in rows.columns
        }
        return rows.selectExpr(
            "*",
            *(
                f"coalesce(string({expr}), 'none') AS {name}"
                for name, expr in missing_columns.items()
            ),
        )

"""Distributed prefix sums using only built-in Spark functions, without moving a whole group into a single task."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.frames import partitions_for
from carelake.operators.joins import union_all

RANGE_BYTES = 32 * 2**20


def to_sortable_hex(number: Column) -> Column:
    """Format a number as 16 hex digits that sort in unsigned 64-bit order."""
    return F.lpad(F.hex(number), 16, "0")


def find_range_index(boundaries: Sequence[str], value: Column) -> Column:
    """Count the `boundaries` that are at most `value` by binary search. They must be sorted and contain no spaces."""
    boundary_array = F.split(F.lit(" ".join(boundaries)), " ")
    steps = F.lit(
        [2**power for power in reversed(range(len(boundaries).bit_length()))]
    ).cast("array<int>")

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.try_element_at(boundary_array, index + step) <= value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)


@dataclass(frozen=True)
class Ranges:
    """A partitioning of a table by its hex sort key `position` into ranges of roughly equal weight.

    The boundaries (`cuts`) and each range's starting offsets are computed from `outline`, a narrow projection
    that is cheap to scan. The full rows are then shuffled only once.
    """

    outline: DataFrame
    cuts: list[str]

    @classmethod
    def of(
        cls, narrow_df: DataFrame, total_bytes: int = 0, weight: str = "1"
    ) -> "Ranges":
        """Build ranges for `total_bytes` of rows, each with a small integer `weight`. Collects only the boundaries."""
        num_partitions = partitions_for(
            narrow_df.sparkSession, total_bytes, RANGE_BYTES
        )
        positions_df = narrow_df.selectExpr(
            f"explode(array_repeat(position, {weight})) AS position"
        )
        partitioned_df = positions_df.repartitionByRange(num_partitions, "position")
        lower_bounds_df = partitioned_df.groupBy(F.spark_partition_id()).agg(
            F.min("position").alias("first")
        )
        return cls(
            narrow_df, sorted({row.first for row in lower_bounds_df.collect()})[1:]
        )

    def sums_before(
        self, rows: DataFrame, sum_cols: Sequence[str], group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Add `<column>_before` for each of `sum_cols`: its exclusive prefix sum within each `group_cols` group.

        `rows` must be `outline` or the table it was projected from. The order of rows with equal positions is undefined.
        """
        range_index = find_range_index(self.cuts, F.col("position"))
        totals_df = self.outline.groupBy(*group_cols, range_index.alias("range")).agg(
            *(F.sum(c).alias(c) for c in sum_cols)
        )
        range_window = Window.partitionBy(*group_cols).orderBy("range")
        # Offset rows have a null position, so they sort first and seed each range with the totals of earlier ranges.
        offsets_df = totals_df.withColumns(
            {c: F.sum(c).over(range_window) - F.col(c) for c in sum_cols}
        )
        running_window = (
            Window.partitionBy("range", *group_cols)
            .orderBy("position")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return (
            union_all(rows.withColumn("range", range_index), offsets_df)
            .repartitionById(len(self.cuts) + 1, "range")
            .withColumns(
                {
                    f"{c}_before": F.sum(c).over(running_window) - F.col(c)
                    for c in sum_cols
                }
            )
            .filter("position IS NOT NULL")
            .drop("range")
        )

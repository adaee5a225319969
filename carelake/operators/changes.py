"""Row-level diffs between two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carelake.operators.grouping import aggregate
from carelake.operators.joins import union_all


def row_changes(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed key, with its non-key columns in the structs `old` and `new`.

    Keys must be unique in each snapshot. `old` is null for inserts and `new` is null for deletes.
    """
    values = (
        f"struct({', '.join(column for column in after.columns if column not in keys)})"
    )
    combined = union_all(
        before.selectExpr(*keys, f"{values} AS old"),
        after.selectExpr(*keys, f"{values} AS new"),
    )
    return aggregate(combined, keys, old="max(old)", new="max(new)").filter(
        "NOT old <=> new"
    )

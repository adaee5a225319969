"""Checks for orphaned foreign keys, which silently drop rows in inner joins and produce nulls in outer joins."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from carelake.operators.grouping import aggregate, create_literal_df
from carelake.operators.joins import union_all

# Foreign key columns of each silver table.
FOREIGN_KEYS = {
    "encounters": ("patient_id", "provider_id", "payer_id"),
    "conditions": ("patient_id", "encounter_id"),
    "procedures": ("patient_id", "encounter_id"),
}
PARENT_TABLES = {
    "patient_id": "patients",
    "provider_id": "providers",
    "payer_id": "payers",
    "encounter_id": "encounters",
}


def orphan_audit(silver: Mapping[str, DataFrame]) -> DataFrame:
    """Count null and orphaned values for each foreign key in the silver tables.

    Key values are aggregated before the join, so a hot key is looked up only once.
    """

    def unpivot_keys(table: str) -> DataFrame:
        columns = FOREIGN_KEYS[table]
        stack_args = ", ".join(f"'{column}', {column}" for column in columns)
        return silver[table].selectExpr(
            f"'{table}' AS child_table",
            f"stack({len(columns)}, {stack_args}) AS (child_column, id)",
        )

    key_counts = aggregate(
        union_all(*map(unpivot_keys, FOREIGN_KEYS)),
        ["child_table", "child_column", "id"],
        uses="count(*)",
    )
    parent_keys = union_all(
        *(
            silver[table].selectExpr(f"'{key}' AS child_column", f"{key} AS id")
            for key, table in PARENT_TABLES.items()
        )
    )
    joined = key_counts.join(
        parent_keys.distinct().selectExpr("*", "true AS is_known"),
        ["child_column", "id"],
        "left",
    )

    zero_rows = [
        (table, key, 0) for table, keys in FOREIGN_KEYS.items() for key in keys
    ]
    default_counts = create_literal_df(
        key_counts.sparkSession, ["child_table", "child_column", "uses"], zero_rows
    )
    is_orphan = "id IS NOT NULL AND is_known IS NULL"
    return aggregate(
        union_all(joined, default_counts),
        ["child_table", "child_column"],
        child_rows="sum(uses)",
        null_rows="sum(IF(id IS NULL, uses, 0))",
        orphan_rows=f"sum(IF({is_orphan}, uses, 0))",
        orphan_ids=f"count_if({is_orphan})",
    )

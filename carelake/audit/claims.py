"""Claim cost reconciliation."""

from pyspark.sql import DataFrame

from carelake.functions.amounts import rounded_balance, total
from carelake.functions.parsing import parse_amount
from carelake.operators.grouping import aggregate
from carelake.operators.quality import drop_null_rows
from carelake.plans.silver import get_latest_records, get_load_order_columns


def claim_procedure_reconciliation(
    encounters: DataFrame, raw_procedures: DataFrame
) -> DataFrame:
    """Return encounters whose claim cost does not match base cost plus billed procedures to the cent.

    Each load replaces the full procedure list of the encounters it contains, so resent line items count once.
    """
    per_load = aggregate(
        drop_null_rows(raw_procedures, ["encounter"]),
        ["encounter AS encounter_id", *get_load_order_columns(raw_procedures)],
        lines="count(*)",
        billed=total(parse_amount("base_cost")),
    )
    claims = drop_null_rows(encounters, ["total_claim_cost", "base_cost"])
    discrepancy_expr = rounded_balance(
        "total_claim_cost", "-base_cost", "-coalesce(billed, 0)"
    )
    reconciliation = claims.join(
        get_latest_records(per_load, ["encounter_id"]), "encounter_id", "left"
    ).selectExpr(
        "encounter_id",
        "encounter_class",
        "total_claim_cost",
        "base_cost",
        "coalesce(lines, 0) AS procedure_lines",
        "coalesce(billed, 0) AS procedure_cost",
        f"{discrepancy_expr} AS unexplained",
    )
    return reconciliation.filter("unexplained != 0")

"""Encounter load audits: rejected rows, row count reconciliation and restatements."""

from pyspark.sql import DataFrame

from carelake.functions.amounts import total
from carelake.functions.dates import utc_day, utc_month
from carelake.functions.parsing import parse_time
from carelake.operators.dedup import mark_latest
from carelake.operators.grouping import aggregate
from carelake.operators.quality import drop_null_rows
from carelake.plans.silver import (
    REQUIRED_ENCOUNTER_FIELDS,
    get_latest_records,
    get_load_order_columns,
    parse_encounters,
    prune_raw_columns,
)
from carelake.schemas import SOURCE_COLUMNS


def encounter_rejects(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows excluded from silver, unchanged, with the first matching rejection `reason`."""
    null_id_rows = raw_df.filter("id IS NULL").selectExpr("*", "'missing_id' AS reason")
    rows_with_id = mark_latest(
        raw_df.filter("id IS NOT NULL"),
        ["id"],
        get_load_order_columns(raw_df),
        "is_latest",
    )
    classified = rows_with_id.selectExpr(
        *raw_df.columns,
        f"""CASE WHEN NOT is_latest THEN 'superseded'
                 WHEN patient IS NULL THEN 'missing_patient'
                 WHEN {parse_time("start_at")} IS NULL THEN 'bad_start' END AS reason""",
    )
    return null_id_rows.unionByName(classified.filter("reason IS NOT NULL"))


def load_reconciliation(raw_df: DataFrame) -> DataFrame:
    """Break down each load's row count into null IDs, duplicates, and new, changed or unchanged IDs.

    `late_ids` counts late-arriving encounters: new IDs that started before the previous load date.
    """
    per_load = aggregate(
        raw_df,
        ["id", "ingest_date"],
        copies="count(*)",
        text=f"max(struct({', '.join(SOURCE_COLUMNS['encounters'][1:])}))",
    )
    classified = per_load.selectExpr(
        "*", "lag(text) OVER (PARTITION BY id ORDER BY ingest_date) AS earlier"
    ).selectExpr(
        "ingest_date",
        "copies",
        f"{utc_day(parse_time('text.start_at'))} AS start_day",
        """CASE WHEN id IS NULL THEN 'keyless'
                WHEN earlier IS NULL THEN 'new'
                WHEN earlier = text THEN 'unchanged'
                ELSE 'changed' END AS status""",
    )
    # Pre-aggregate by day before joining to the load dates, so the number of dates bounds the join input.
    counts = aggregate(
        classified,
        ["ingest_date", "status", "start_day"],
        ids="count(*)",
        lines="sum(copies)",
    )
    load_dates = raw_df.selectExpr("ingest_date").distinct()
    previous_loads = load_dates.selectExpr(
        "*", "lag(ingest_date) OVER (ORDER BY ingest_date) AS previous_load"
    )
    return aggregate(
        counts.join(previous_loads, "ingest_date"),
        ["ingest_date"],
        raw_rows="sum(lines)",
        null_id_rows="sum(IF(status = 'keyless', lines, 0))",
        extra_rows="sum(IF(status = 'keyless', 0, lines - ids))",
        **{
            f"{status}_ids": f"sum(IF(status = '{status}', ids, 0))"
            for status in ("new", "changed", "unchanged")
        },
        late_ids="sum(IF(status = 'new' AND start_day < previous_load, ids, 0))",
    )


def utilization_restatement(raw_df: DataFrame) -> DataFrame:
    """Return restated values and deltas for the monthly encounter counts and costs changed by each load.

    Each encounter version is added once on arrival and retracted when superseded,
    which avoids recomputing the totals for every load.
    """
    fields = [*REQUIRED_ENCOUNTER_FIELDS, "encounter_class", "total_claim_cost"]
    per_load = get_latest_records(
        drop_null_rows(prune_raw_columns(raw_df, fields), ["id"]), ["id", "ingest_date"]
    )
    versions = parse_encounters(
        per_load, fields, keep=["ingest_date AS arrived"]
    ).selectExpr(
        "*",
        "lead(arrived) OVER (PARTITION BY encounter_id ORDER BY arrived) AS replaced",
    )
    changelog = (
        drop_null_rows(versions, REQUIRED_ENCOUNTER_FIELDS)
        .selectExpr(
            "*", "stack(2, arrived, 1, replaced, -1) AS (ingest_date, direction)"
        )
        .filter("ingest_date IS NOT NULL")
    )
    deltas = aggregate(
        changelog,
        ["ingest_date", f"{utc_month('start_ts')} AS month", "encounter_class"],
        encounters_change="sum(direction)",
        cost=f"coalesce({total('direction * total_claim_cost')}, 0)",
    )
    cumulative_window = (
        "OVER (PARTITION BY month, encounter_class ORDER BY ingest_date)"
    )
    return deltas.filter("encounters_change != 0 OR cost != 0").selectExpr(
        "ingest_date",
        "month",
        "encounter_class",
        f"sum(encounters_change) {cumulative_window} AS encounters",
        f"{total('cost', cumulative_window)} AS total_cost",
        "encounters_change",
        "cost AS cost_change",
    )

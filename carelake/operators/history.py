"""SCD Type 2 history: one row per version of a key, valid from `effective_from` until `effective_to`.

The input is a set of *observations*: point-in-time snapshots of a record, at most one per key and timestamp.
A new version starts when an observation's tracked columns differ from the previous one, and takes all its values
from that observation. A key has at most one observation per load, which bounds the window sizes.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from carelake.functions.dates import time_literal
from carelake.functions.text import fingerprint
from carelake.operators.joins import union_all


def with_row_hash(df: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    """Add `row_hash` over the tracked columns. Nulls are skipped, so (a, null, b) equals (a, b, null)."""
    return df.selectExpr("*", f"{fingerprint(tracked_columns, '||')} AS row_hash")


def to_observations(
    df: DataFrame, tracked_columns: Sequence[str], timestamp_expr: str
) -> DataFrame:
    """Convert rows to observations by adding `row_hash` and setting `effective_from` to `timestamp_expr`."""
    return with_row_hash(df, tracked_columns).selectExpr(
        "*", f"{timestamp_expr} AS effective_from"
    )


def get_current_versions(history: DataFrame) -> DataFrame:
    """Return the current version of each key."""
    return history.filter("is_current")


def scd2_build_history(observations: DataFrame, key: str) -> DataFrame:
    """Build the full SCD Type 2 history from a set of observations."""
    window = f"OVER (PARTITION BY {key} ORDER BY effective_from)"
    return (
        observations.selectExpr(
            "*", f"row_hash <=> lag(row_hash) {window} AS _unchanged"
        )
        .filter("NOT _unchanged")
        .drop("_unchanged")
        .selectExpr("*", f"lead(effective_from) {window} AS effective_to")
        .selectExpr("*", "effective_to IS NULL AS is_current")
    )


def scd2_merge_observations(
    history: DataFrame, observations: DataFrame, key: str, allow_replay: bool = False
) -> DataFrame:
    """Merge observations into the current versions and return the unchanged, closed, corrected and new versions.

    An observation that differs from the key's current version replaces it if both have the same timestamp. If it
    is older, the job fails unless `allow_replay` is set, in which case it is treated as already merged.
    """
    current = (
        get_current_versions(history)
        .drop("effective_to", "is_current")
        .selectExpr("*", "true AS _stored")
    )
    key_window = f"OVER (PARTITION BY {key})"
    key_time_window = f"OVER (PARTITION BY {key}, effective_from)"
    out_of_order_error = f"raise_error('A change of ' || {key} || ' is dated before its current version.') IS NULL"
    timeline = (
        union_all(current, observations.selectExpr("*", "false AS _stored"))
        .selectExpr(
            "*",
            f"max(IF(_stored, struct(effective_from, row_hash), NULL)) {key_window} AS _current",
            f"min(row_hash) {key_time_window} != max(row_hash) {key_time_window} AS _corrected",
        )
        .filter(
            f"""CASE WHEN _current IS NULL OR effective_from > _current.effective_from THEN true
                     WHEN effective_from = _current.effective_from THEN _stored != _corrected
                     WHEN {allow_replay} OR row_hash = _current.row_hash THEN false
                     ELSE {out_of_order_error} END"""
        )
    )
    return scd2_build_history(timeline.drop("_stored", "_current", "_corrected"), key)


def scd2_initial_load(
    updates: DataFrame, tracked_columns: Sequence[str], effective_ts: datetime
) -> DataFrame:
    """Build the initial history, in which every row is a current version."""
    return to_observations(
        updates, tracked_columns, time_literal(effective_ts)
    ).selectExpr(
        "*", "CAST(NULL AS TIMESTAMP_LTZ) AS effective_to", "true AS is_current"
    )


def scd2_merge(
    history: DataFrame,
    updates: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    effective_ts: datetime,
) -> DataFrame:
    """Merge `updates` (one row per key) into the history. Keys absent from `updates` stay current."""
    merged = scd2_merge_observations(
        history,
        to_observations(updates, tracked_columns, time_literal(effective_ts)),
        key,
    )
    return union_all(history.filter("NOT is_current"), merged)


def scd2_preview_changes(
    history: DataFrame, updates: DataFrame, key: str, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return the old and new tracked values of each key whose current version a merge would close."""
    old = get_current_versions(history).selectExpr(
        key,
        *(f"{name} AS old_{name}" for name in tracked_columns),
        "effective_from AS old_since",
        "row_hash AS _old",
    )
    new = with_row_hash(updates, tracked_columns).selectExpr(
        key, *(f"{name} AS new_{name}" for name in tracked_columns), "row_hash AS _new"
    )
    return old.join(new, key).filter("_old != _new").drop("_old", "_new")

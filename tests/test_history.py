"""Tests for slowly changing dimension (SCD) Type 2 history."""

import pytest

from carelake.operators.history import (
    get_current_versions,
    scd2_merge,
    scd2_preview_changes,
    scd2_initial_load,
)
from carelake.plans.incremental import merge_patients
from tests.support import DAY_2, at, delivered, create_df, rows

T1 = at("2025-01-01")
T2 = at("2025-02-01")
T3 = at("2025-03-01")
TRACKED_COLUMNS = ["city", "state", "zip"]
VERSION_COLUMNS = (
    "id",
    "city",
    "income",
    "effective_from",
    "effective_to",
    "is_current",
)


def create_people_df(spark, *records):
    return create_df(
        spark,
        "id string, city string, state string, zip string, income int",
        list(records),
    )


@pytest.fixture
def first_load(spark):
    records = [
        (person_id, "X", "S", "1", 10) for person_id in ("absent", "mover", "richer")
    ]
    return scd2_initial_load(
        create_people_df(spark, *records, ("shifted", "X", None, "1", 10)),
        TRACKED_COLUMNS,
        T1,
    )


@pytest.fixture
def updates(spark):
    return create_people_df(
        spark,
        ("mover", "Y", "S", "1", 20),
        ("new", "X", "S", "1", 20),
        ("richer", "X", "S", "1", 20),
        ("shifted", "X", "1", None, 20),
    )


def test_merge_creates_versions_only_for_new_keys_and_tracked_changes(
    first_load, updates
):
    assert rows(
        scd2_merge(first_load, updates, "id", TRACKED_COLUMNS, T2), *VERSION_COLUMNS
    ) == [
        ("absent", "X", 10, T1, None, True),
        ("mover", "X", 10, T1, T2, False),
        ("mover", "Y", 20, T2, None, True),
        ("new", "X", 20, T2, None, True),
        ("richer", "X", 10, T1, None, True),
        ("shifted", "X", 10, T1, None, True),
    ]


def test_merge_is_idempotent(first_load, updates):
    merged_df = scd2_merge(first_load, updates, "id", TRACKED_COLUMNS, T2)
    assert rows(scd2_merge(merged_df, updates, "id", TRACKED_COLUMNS, T3)) == rows(
        merged_df
    )


def test_reverting_tracked_value_creates_third_version(spark, first_load, updates):
    merged_df = scd2_merge(first_load, updates, "id", TRACKED_COLUMNS, T2)
    reverted_df = scd2_merge(
        merged_df,
        create_people_df(spark, ("mover", "X", "S", "1", 30)),
        "id",
        TRACKED_COLUMNS,
        T3,
    )
    assert rows(
        reverted_df.filter("id = 'mover'"), "effective_from", "effective_to", "city"
    ) == [
        (T1, T2, "X"),
        (T2, T3, "Y"),
        (T3, None, "X"),
    ]


def test_change_at_same_timestamp_overwrites_current_version(first_load, updates):
    merged_df = scd2_merge(first_load, updates, "id", TRACKED_COLUMNS, T1)
    assert rows(merged_df.filter("id IN ('mover', 'richer')"), *VERSION_COLUMNS) == [
        ("mover", "Y", 20, T1, None, True),
        ("richer", "X", 10, T1, None, True),
    ]


def test_backdated_merge_raises_only_when_tracked_columns_change(first_load, updates):
    earlier_ts = at("2024-01-01")
    assert rows(
        scd2_merge(
            first_load,
            updates.filter("id = 'richer'"),
            "id",
            TRACKED_COLUMNS,
            earlier_ts,
        )
    ) == rows(first_load)
    with pytest.raises(Exception, match="mover is dated before its current version"):
        scd2_merge(first_load, updates, "id", TRACKED_COLUMNS, earlier_ts).collect()


def test_preview_lists_versions_that_merge_would_expire(first_load, updates):
    assert rows(scd2_preview_changes(first_load, updates, "id", TRACKED_COLUMNS)) == [
        ("mover", "X", "S", "1", T1, "Y", "S", "1")
    ]


def test_failed_merge_preserves_stored_history(spark, lake):
    merge_patients(
        lake.patient_history,
        delivered(spark, "patients", [{"id": "p", "city": "old"}]),
        T1,
    )
    updates_df = delivered(
        spark, "patients", [{"id": "p", "city": "new", "ingest_date": DAY_2}]
    )
    failing_df = updates_df.repartition(2).selectExpr(
        "* EXCEPT (zip)", "string(raise_error('bad disk')) AS zip"
    )
    with pytest.raises(Exception, match="bad disk"):
        merge_patients(lake.patient_history, failing_df, T2)
    assert rows(lake.patient_history.read(), "city", "is_current") == [("Old", True)]

    merge_patients(lake.patient_history, updates_df, T2)
    assert rows(
        get_current_versions(lake.patient_history.read()), "city", "effective_from"
    ) == [("New", T2)]

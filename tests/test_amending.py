"""Test that incremental refresh and patient erasure produce the same lake as a full rebuild."""

import gzip
from collections import Counter
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from carelake.jobs.erasure import erase_patients
from carelake.jobs.queries import patient_erasure, refresh_incremental
from carelake.jobs.refresh import FullRefreshNeeded, refresh, resume
from carelake.plans.incremental import FactChanges
from carelake.plans.warehouse import REPORTING_DATE
from carelake.schemas import SILVER_SCHEMAS, SOURCE_TABLES, STAR_SCHEMAS
from carelake.sources.deliveries import read_archive
from carelake.sources.lake import Lake
from tests.support import (
    DAY_1,
    DAY_2,
    at,
    get_reference_rows,
    encounter,
    create_df,
    rows,
    write_archive,
)

TABLES = [
    *(("silver", name) for name in SILVER_SCHEMAS),
    *(("gold", name) for name in STAR_SCHEMAS),
]


def snapshot_lake(lake):
    return {table: rows(lake.read_table(*table)) for table in TABLES}


def create_archive(spark, folder, **tables):
    folder.mkdir()
    return read_archive(spark, write_archive(folder, **tables))


def collect_raw_rows(archive):
    """Return the raw rows by table, converting empty strings to null as the landing zone does."""
    tables = {
        name: pq.read_table(f"{archive}/raw_{name}.parquet").to_pylist()
        for name in SOURCE_TABLES
    }
    return {
        name: [
            {key: value or None for key, value in row.items()} for row in tables[name]
        ]
        for name in tables
    }


def test_incremental_refresh_reads_only_new_load_and_matches_full_rebuild(
    spark, tmp_path, monkeypatch
):
    lake = Lake.create(spark, str(tmp_path / "monthly"), period_months=1)
    newer_load = {"ingest_date": DAY_2}
    original = create_archive(
        spark,
        tmp_path / "first",
        patients=[{"id": "p", "city": "a"}, {"id": "p", "city": "b", **newer_load}],
        payers=[
            {"id": "y", "payer_name": "Old"},
            {"payer_name": "?"},
            {"id": "y", "payer_name": "Wrong", **newer_load},
        ],
        conditions=[
            {"patient": "p", "encounter": "stay", "code": "1", "description": "flu"}
        ],
        procedures=[{"encounter": "stay"}, {"encounter": "stay", **newer_load}],
        encounters=[
            encounter("stay", "p", "2019-12-20", "2019-12-21", total_claim_cost="10"),
            encounter("same month", "q", "2019-12-01", kind="wellness"),
            encounter("voided", "q", "2011-01-01", kind="wellness"),
            encounter("voided", "q", "void", **newer_load),
            encounter("return", "p", "2020-01-05", "2020-01-06", **newer_load),
        ],
    )
    corrected = create_archive(
        spark,
        tmp_path / "corrected",
        payers=[{"id": "y", "payer_name": "Right", **newer_load}],
        encounters=[
            encounter(
                "stay",
                "p",
                "2019-12-20",
                "2019-12-21",
                total_claim_cost="7",
                **newer_load,
            )
        ],
    )
    runs = [
        (original, DAY_1, at("2025-01-01")),
        (original, DAY_2, at("2025-02-01")),
        (corrected, DAY_2, at("2025-02-02")),
    ]
    rebuilt_lake = Lake.scratch(spark)
    for run in runs:
        refresh(rebuilt_lake, *run)

    refresh(lake, *runs[0], incremental=True)
    landing_files = list(Path(lake.path("landing")).rglob("*.csv.gz"))
    assert landing_files
    for file in landing_files:
        file.write_text("corrupted on purpose")
    refresh(lake, *runs[1], incremental=True)
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(FactChanges, "apply")
        refresh(lake, *runs[2], incremental=True)
    with pytest.raises(FullRefreshNeeded, match="didn't finish"):
        refresh(lake, *runs[2], incremental=True)
    with monkeypatch.context() as patch:
        patch.setattr(
            "carelake.jobs.journal.Run.finished_steps",
            lambda run: {"landing", "bronze"},
        )
        resume(lake)
    assert snapshot_lake(lake) == snapshot_lake(rebuilt_lake)
    assert rows(lake.read_table("gold", "agg_cost_by_condition"), "total_cost") == [
        (7.0,)
    ]
    with pytest.raises(FullRefreshNeeded, match="newest run date"):
        refresh(lake, *runs[0], incremental=True)


def test_change_report_matches_diff_of_reference_results(spark, archive, tmp_path):
    raw_rows = collect_raw_rows(archive)
    prior_archive = write_archive(
        tmp_path,
        **{
            n: [r for r in raw_rows[n] if r["ingest_date"] < REPORTING_DATE]
            for n in raw_rows
        },
    )
    report = {row[:2]: row[2:6] for row in rows(refresh_incremental(spark, archive))}
    assert set(report) == set(TABLES)
    for table, name in {
        **{
            ("silver", name): f"silver_{name}"
            for name in SILVER_SCHEMAS
            if name != "patients"
        },
        **{
            ("gold", name): f"gold_{name.removeprefix('agg_')}"
            for name in STAR_SCHEMAS
            if not name.startswith("dim_")
        },
    }.items():
        before, after = (
            Counter(
                tuple(r.values()) for r in get_reference_rows(name, path, landed=True)
            )
            for path in (prior_archive, archive)
        )
        assert report[table] == (
            before.total(),
            after.total(),
            (after - before).total(),
            (before - after).total(),
        ), table


def test_erasure_removes_patient_data_from_all_files(spark, lake, tmp_path):
    # All patients and their identifiers are synthetic.
    retained_rows = {
        "patients": [
            {"id": "kept", "city": "a"},
            {"id": "kept", "city": "b", "ingest_date": DAY_2},
        ],
        "encounters": [
            encounter("given away", "kept", "2024-01-01", ingest_date=DAY_2)
        ],
        "conditions": [
            {"patient": "kept", "encounter": "given away", "description": 'a,\n"b"'}
        ],
        "procedures": [{"code": "twice"}] * 2,
    }
    erased_rows = {
        "patients": [
            {"id": "SECRET", "ssn": "SECRET-1", "city": "a"},
            {"id": "SECRET", "ingest_date": DAY_2},
        ],
        "encounters": [
            encounter("given away", "SECRET", "2024-01-01"),
            encounter("SECRET visit", "kept", "2012-01-01"),
            encounter("SECRET visit", "SECRET", "2012-01-01", ingest_date=DAY_2),
        ],
        "conditions": [
            {
                "patient": "kept",
                "encounter": "SECRET visit",
                "description": "SECRET illness",
            }
        ],
        "procedures": [{"patient": "SECRET", "ingest_date": DAY_2}],
    }
    full_archive = create_archive(
        spark,
        tmp_path / "whole",
        **{name: retained_rows[name] + erased_rows[name] for name in retained_rows},
    )
    retained_archive = create_archive(spark, tmp_path / "rest", **retained_rows)
    expected_lake = Lake.scratch(spark)
    for run_date in (DAY_1, DAY_2):
        refresh(lake, full_archive, run_date, at(str(run_date)))
        refresh(expected_lake, retained_archive, run_date, at(str(run_date)))

    for _ in range(2):
        erase_patients(
            lake,
            create_df(spark, "patient_id string", [("SECRET",), ("SECRET",), (None,)]),
        )
        assert snapshot_lake(lake) == snapshot_lake(expected_lake)
    for file in filter(Path.is_file, Path(lake.root).rglob("*")):
        contents = (
            pq.ParquetFile(file).read().to_pylist()
            if file.suffix == ".parquet"
            else file.read_bytes()
        )
        assert "SECRET" not in str(
            gzip.decompress(contents) if file.suffix == ".gz" else contents
        ), file
    assert (
        rows(lake.read_table("bronze", "procedures"), "code", "_run_date")
        == [("twice", str(DAY_1))] * 2
    )


def test_erasing_deceased_patients_matches_reference_for_retained_rows(
    spark, archive, tmp_path
):
    def is_iso_date(text):
        try:
            return str(date.fromisoformat(text.strip(" "))) == text.strip(" ")
        except ValueError:
            return False

    raw_rows = collect_raw_rows(archive)
    deceased_ids = {
        row["id"]
        for row in raw_rows["patients"]
        if row["id"] and is_iso_date(row["deathdate"] or "")
    }
    latest_encounters = [
        row
        for row in get_reference_rows("parsed_encounters", archive, landed=True)
        if row["recency"] == 1
    ]
    erased_encounter_ids = {
        row["id"]
        for row in latest_encounters
        if row["id"] and row["patient"] in deceased_ids
    }
    retained_rows = raw_rows | {
        "patients": [
            row for row in raw_rows["patients"] if row["id"] not in deceased_ids
        ],
        **{
            name: [
                row
                for row in raw_rows[name]
                if row["patient"] not in deceased_ids
                and row[key] not in erased_encounter_ids
            ]
            for name, key in {
                "encounters": "id",
                "conditions": "encounter",
                "procedures": "encounter",
            }.items()
        },
    }
    expected = {
        (zone, name): (
            len(table_rows),
            sum(value is None for row in table_rows for value in row.values()),
        )
        for zone in ("landing", "bronze")
        for name, table_rows in retained_rows.items()
    }
    for zone in ("silver", "gold"):
        for row in get_reference_rows(
            f"{zone}_refresh", write_archive(tmp_path, **retained_rows)
        ):
            expected[zone, row["table_name"]] = (row["row_count"], row["null_cells"])

    report = {row[:2]: row[3:] for row in rows(patient_erasure(spark, archive))}
    # The reference SQL builds dim_patient from a multi-run history, so its null count may differ.
    assert (
        deceased_ids
        and report.pop(("gold", "dim_patient"))[0]
        == expected.pop(("gold", "dim_patient"))[0]
    )
    assert report == expected

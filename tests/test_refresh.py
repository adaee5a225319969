"""End-to-end refresh tests from CSV exports to reports, including reruns, restarts and the CLI."""

import csv
import re

import pytest

from carelake.cli import main, discover_queries
from carelake.definitions import build_definition_sql
from carelake.jobs import stages
from carelake.jobs.journal import Run
from carelake.jobs.queries import (
    refresh_restart,
    refresh_same_day_rerun,
    silver_refresh,
)
from carelake.jobs.refresh import refresh, resume
from carelake.plans import gold
from carelake.plans.warehouse import REPORTING_TIME, StoredWarehouse
from carelake.schemas import SOURCE_COLUMNS, SOURCE_TABLES
from carelake.serving.views import register_gold_views
from carelake.sources.deliveries import read_archive, read_exports
from carelake.sources.lake import Lake
from carelake.sources.landing import HEADER_ALIASES
from tests.support import (
    DAY_1,
    assert_matches_sql,
    at,
    get_reference_rows,
    encounter,
    get_physical_plan,
    rows,
    write_archive,
)


def write_exports(folder, **tables):
    """Write CSV exports with uppercase source-system headers, reversed column order and one extra column."""
    folder.mkdir()
    for table, columns in SOURCE_COLUMNS.items():
        header_by_column = {
            name: header for header, name in HEADER_ALIASES.get(table, {}).items()
        }
        with open(folder / f"{table}.csv", "w", newline="") as file:
            writer = csv.DictWriter(file, ["spare", *reversed(columns)])
            writer.writerow(
                {
                    name: header_by_column.get(name, name).upper()
                    for name in writer.fieldnames
                }
            )
            writer.writerows(tables.get(table, []))
    return str(folder)


def test_cli_refreshes_and_queries_two_daily_exports(lake, tmp_path, capsys):
    day_1_dir = write_exports(
        tmp_path / "first",
        patients=[{"id": "p", "city": "salem", "zip": "01970"}],
        payers=[{"id": "y", "payer_name": "Mutual, Inc."}],
        encounters=[
            encounter(
                "e1", "p", "2024-12-20", "2024-12-22", payer="y", total_claim_cost="100"
            )
        ],
    )
    day_2_dir = write_exports(
        tmp_path / "second",
        patients=[{"id": "p", "city": "lynn", "zip": "01901"}],
        encounters=[
            encounter(
                "e2",
                "p",
                "2025-01-01",
                "2025-01-02",
                payer="y",
                total_claim_cost="50.5",
            )
        ],
    )
    for export_dir, day in [(day_1_dir, "2025-01-01"), (day_2_dir, "2025-01-02")]:
        main(
            [
                "refresh",
                lake.root,
                "--exports",
                export_dir,
                "--run-date",
                day,
                "--clock",
                f"{day}T06:00",
            ]
        )

    assert rows(
        lake.read_table("silver", "patients"), "city", "zip", "effective_to"
    ) == [
        ("Lynn", "01901", None),
        ("Salem", "01970", at("2025-01-02 06:00")),
    ]
    assert rows(
        lake.read_table("gold", "fact_encounters"), "encounter_id", "readmitted_30d"
    ) == [("e1", 1), ("e2", 0)]

    main(["sql", lake.root, "SELECT count(*) || ' summaries' FROM gold.exec_summary"])
    main(["query", "cost_by_payer", lake.root])
    stdout = capsys.readouterr().out
    assert "2 summaries" in stdout and "Mutual, Inc." in stdout and "150.5" in stdout
    for day, expected_cost in [("2025-06-01", "100.0"), ("2026-06-01", "50.5")]:
        main(
            [
                "query",
                "cost_yoy_by_payer",
                lake.root,
                "--as-of",
                day,
                "--output",
                f"{tmp_path}/{day}",
            ]
        )
        assert rows(
            lake.spark.read.parquet(f"{tmp_path}/{day}"), "string(sum(total_cost))"
        ) == [(expected_cost,)]
    with pytest.raises(SystemExit, match="one select"):
        main(["sql", lake.root, "DROP VIEW gold.dim_date"])


def test_resume_after_partial_bronze_load_does_not_duplicate_rows(
    spark, lake, tmp_path, monkeypatch
):
    records = {table: [{columns[0]: "x"}] for table, columns in SOURCE_COLUMNS.items()}
    exports = read_exports(spark, write_exports(tmp_path / "exports", **records), DAY_1)
    original_append = stages.append_bronze

    def fail_on_payers_append(batch_df, path, load_id):
        if path.endswith("payers"):
            raise OSError("storage is away")
        return original_append(batch_df, path, load_id)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(stages, "append_bronze", fail_on_payers_append)
        refresh(lake, exports, DAY_1, at("2025-01-01 06:00"))
    assert not lake.has_table("silver", "patients")

    resume(lake)
    resume(lake)
    for table in SOURCE_TABLES:
        assert rows(lake.read_table("bronze", table), "_ingest_ts") == [
            (at("2025-01-01 06:00"),)
        ]
    assert lake.read_table("gold", "exec_summary").count() == 1
    assert "summary" in Run.latest(lake).finished_steps()


def test_silver_uses_latest_export_for_same_run_date(spark, lake, tmp_path):
    for hour, payer_name in [("06", "Wrong"), ("07", "Right")]:
        export_dir = write_exports(
            tmp_path / hour, payers=[{"id": "y", "payer_name": payer_name}]
        )
        stages.run_landing(lake, read_exports(spark, export_dir, DAY_1), DAY_1)
        stages.run_bronze(lake, DAY_1, at(f"2025-01-01 {hour}:00"))
    stages.run_silver(lake, at("2025-01-01 07:00"))
    assert rows(lake.read_table("silver", "payers")) == [("y", "Right")]


def test_gold_failure_preserves_tables_and_resume_appends_summary_once(
    spark, lake, tmp_path, monkeypatch
):
    def create_exports(encounter_id):
        export_dir = write_exports(
            tmp_path / encounter_id,
            encounters=[encounter(encounter_id, "p", "2024-01-01")],
        )
        return read_exports(spark, export_dir, DAY_1)

    refresh(lake, create_exports("old"), DAY_1, at("2025-01-01 06:00"))
    register_gold_views(lake)
    build_fact = gold.fact_encounters
    record_step = Run.record
    with monkeypatch.context() as patched, pytest.raises(Exception, match="bad disk"):
        patched.setattr(
            gold,
            "fact_encounters",
            lambda df: build_fact(df).filter("raise_error('bad disk') IS NULL"),
        )
        refresh(lake, create_exports("new"), DAY_1, at("2025-01-01 07:00"))
    assert rows(spark.table("gold.fact_encounters"), "encounter_id") == [("old",)]

    def fail_before_recording_summary_step(run, step):
        if step == "summary":
            raise OSError("lost")
        record_step(run, step)

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(Run, "record", fail_before_recording_summary_step)
        resume(lake)
    resume(lake)
    assert rows(spark.table("gold.fact_encounters"), "encounter_id") == [
        ("new",),
        ("old",),
    ]
    assert spark.table("gold.exec_summary").count() == 2


def test_silver_refresh_keeps_archive_rows_with_empty_string_keys(spark, tmp_path):
    records = [
        encounter("", "p", "2024-01-01"),
        encounter("e1", "", "2024-01-01"),
        encounter("e2", "p", "2024-01-01"),
    ]
    counts = dict(
        rows(
            silver_refresh(spark, write_archive(tmp_path, encounters=records)),
            "table_name",
            "row_count",
        )
    )
    assert counts["encounters"] == 3


def sizes(query_name, archive):
    return {
        row["table_name"]: row["row_count"]
        for row in get_reference_rows(query_name, archive, landed=True)
    }


def count_raw_rows(archive, newest_only=False):
    partition_counts = get_reference_rows("land_source_snapshots", archive)
    selected = [
        row
        for row in partition_counts
        if not newest_only or row["ingest_date"] == REPORTING_TIME.date()
    ]
    return {
        table: sum(row["row_count"] for row in selected if row["table_name"] == table)
        for table in SOURCE_TABLES
    }


def group_by_zone(counts, column_index):
    return {
        zone: {row[1]: row[column_index] for row in counts if row[0] == zone}
        for zone, *_ in counts
    }


def test_restarted_refresh_matches_uninterrupted_row_counts(spark, archive):
    counts = rows(refresh_restart(spark, archive))
    partial = group_by_zone(counts, 2)
    final = group_by_zone(counts, 3)
    version_count = len(
        get_reference_rows("silver_patients_merge", archive, landed=True)
    )
    assert final == {
        "bronze": count_raw_rows(archive),
        "silver": sizes("silver_refresh", archive) | {"patients": version_count},
        "gold": sizes("gold_refresh", archive),
    }
    assert (
        partial["bronze"] == final["bronze"]
        and partial["silver"]["patients"] == version_count
    )
    assert (
        0
        < partial["gold"]["fact_encounters"]
        == partial["silver"]["encounters"]
        < final["silver"]["encounters"]
    )


def test_same_day_rerun_adds_rows_only_to_bronze_and_procedures(spark, archive):
    counts = rows(refresh_same_day_rerun(spark, archive))
    before = group_by_zone(counts, 2)
    after = group_by_zone(counts, 3)
    assert before == {
        "bronze": count_raw_rows(archive),
        "silver": sizes("silver_refresh", archive),
    }
    expected = {
        table: before["bronze"][table] + n
        for table, n in count_raw_rows(archive, newest_only=True).items()
    }
    assert after == {
        "bronze": expected,
        "silver": before["silver"] | {"procedures": expected["procedures"]},
    }


@pytest.fixture(scope="module")
def refreshed(spark, archive):
    lake = Lake.scratch(spark)
    refresh(lake, read_archive(spark, archive), None, REPORTING_TIME)
    return lake.root


@pytest.mark.parametrize(
    "name",
    [
        "dashboard_matrix",
        "kpi_payload",
        "readmission_chains",
        "encounter_rejects",
        "claim_procedure_reconciliation",
    ],
)
def test_lake_query_matches_reference_sql_on_archive(spark, archive, refreshed, name):
    assert_matches_sql(
        discover_queries()[name](spark, refreshed),
        build_definition_sql(name, landed=True),
        archive,
    )


def test_lake_reports_use_predicate_pushdown_and_column_pruning(
    spark, configure, refreshed
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    queries = discover_queries()
    plan = get_physical_plan(queries["er_by_year"](spark, refreshed))
    assert "EqualTo(encounter_class,emergency)" in plan
    assert "ReadSchema: struct<start_ts:timestamp,encounter_class:string>" in plan
    assert "GreaterThanOrEqual(start_date_key,20250101)" in get_physical_plan(
        queries["measures_sliced"](spark, refreshed)
    )


def test_ingest_date_and_year_filters_prune_partitions(
    spark, configure, archive, refreshed
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    batch_df = (
        StoredWarehouse(Lake(spark, refreshed))
        .delivered("encounters")
        .filter("ingest_date = DATE '2026-01-01'")
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*_source_date[^]]*2026-01-01",
        get_physical_plan(batch_df),
    )
    sliced_df = discover_queries()["measures_sliced"](spark, refreshed)
    assert re.search(r"PartitionFilters: \[[^]]*_period", get_physical_plan(sliced_df))
    assert_matches_sql(
        sliced_df, build_definition_sql("measures_sliced", landed=True), archive
    )


def test_saved_queries_read_fact_table_from_given_lake(spark, refreshed):
    assert discover_queries()["adhoc_gold_query"](spark, refreshed).count() > 100
    assert all(
        refreshed in file for file in spark.table("gold.fact_encounters").inputFiles()
    )

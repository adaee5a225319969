"""Tests for streaming tables across micro-batches."""

from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from carelake.jobs.stages import run_bronze, run_landing
from carelake.schemas import SOURCE_COLUMNS
from carelake.sources.deliveries import read_raw_table
from carelake.sources.table import PartitionedTable
from carelake.streaming.bronze import ingest_landed_files
from carelake.streaming.encounters import (
    StreamingEncounters,
    StreamingReadmissions,
    StreamingUtilization,
)
from carelake.streaming.inbox import replay_loads, read_inbox_stream
from carelake.streaming.patients import StreamingPatientHistory
from carelake.streaming.queries import stream_bronze_ingest
from tests.support import (
    DAY_1,
    DAY_2,
    DAY_3,
    at,
    blank_as_null,
    delivered,
    encounter,
    rows,
)


def collect_batch_snapshots(spark, sink, table, batches, *columns):
    """Stream each batch into the sink and return a snapshot of its rows after each one."""
    snapshots, inbox_path = [], f"{sink.folder}/inbox"
    for batch in batches:
        delivered(spark, table, batch).write.mode("append").parquet(inbox_path)
        sink.follow(read_inbox_stream(spark, inbox_path, table)).awaitTermination()
        snapshots.append(rows(sink.read(), *columns))
    return snapshots


def test_stale_records_do_not_overwrite_newer_rows_or_restore_deleted_rows(
    spark, tmp_path
):
    batches = [
        [
            encounter(key, "second", "2024-01-01", ingest_date=DAY_2)
            for key in ("kept", "voided")
        ],
        [
            encounter("kept", "first", "2024-01-01"),
            encounter("voided", None, "2024-01-01", ingest_date=DAY_3),
        ],
        [encounter("voided", "second", "2024-01-01", ingest_date=DAY_2)],
    ]
    sink = StreamingEncounters(spark, str(tmp_path))
    assert collect_batch_snapshots(
        spark, sink, "encounters", batches, "encounter_id", "patient_id"
    ) == [
        [("kept", "second"), ("voided", "second")],
        [("kept", "second")],
        [("kept", "second")],
    ]


def test_late_and_corrected_stays_update_and_retract_readmissions(spark, tmp_path):
    batches = [
        [
            encounter("a", "p", "2024-01-01", "2024-01-02"),
            encounter("c", "p", "2024-01-20", "2024-01-21"),
        ],
        [encounter("b", "p", "2024-01-10", "2024-01-11")],
        [encounter("c", "someone else", "2024-01-20", "2024-01-21", ingest_date=DAY_2)],
    ]
    sink = StreamingReadmissions(spark, str(tmp_path))
    assert collect_batch_snapshots(
        spark,
        sink,
        "encounters",
        batches,
        "encounter_id",
        "next_encounter_id",
        "gap_days",
    ) == [
        [("a", "c", 18)],
        [("a", "b", 8), ("b", "c", 9)],
        [("a", "b", 8)],
    ]


@contextmanager
def crash_before_writing(table, monkeypatch):
    """Expect the stream to die in the middle of a batch, when all tables before this one have been written."""
    original_replace = PartitionedTable.replace

    def replace_or_fail(self, *args):
        if self.path == table.path:
            raise OSError("lost in the middle of a batch")
        original_replace(self, *args)

    with monkeypatch.context() as patcher, pytest.raises(
        StreamingQueryException, match="lost in the middle"
    ):
        patcher.setattr(PartitionedTable, "replace", replace_or_fail)
        yield


def test_utilization_applies_corrections_exactly_once_after_crash(
    spark, tmp_path, monkeypatch
):
    raw_df = delivered(
        spark,
        "encounters",
        [
            encounter("stays", "p", "2024-01-01", "2024-01-02"),
            encounter("moves", "p", "2024-01-05", total_claim_cost="0.1"),
            encounter("voided", "q", "2024-03-01", kind=None, total_claim_cost="5"),
            encounter(
                "moves", "p", "2024-02-05", total_claim_cost="0.2", ingest_date=DAY_2
            ),
            encounter("voided", "q", "void", ingest_date=DAY_2),
        ],
    )
    sink = StreamingUtilization(spark, str(tmp_path))
    replay_loads(sink, "encounters", raw_df, [[DAY_1]])
    with crash_before_writing(sink.table, monkeypatch):
        replay_loads(sink, "encounters", raw_df, [[DAY_2]])
    assert rows(sink.read()) == [
        ("2024-01", "inpatient", 2, 1, 0.1, 1.0),
        ("2024-03", None, 1, 1, 5.0, None),
    ]

    sink.follow(
        read_inbox_stream(spark, f"{tmp_path}/inbox", "encounters")
    ).awaitTermination()
    assert rows(sink.read()) == [
        ("2024-01", "inpatient", 1, 1, None, 1.0),
        ("2024-02", "inpatient", 1, 1, 0.2, None),
    ]


def test_readmission_is_retracted_after_crash(spark, tmp_path, monkeypatch):
    stays = [
        encounter("a", "p", "2023-12-30", "2023-12-31"),
        encounter("b", "p", "2024-01-05", "2024-01-06"),
        encounter("b", "p", "2022-01-05", kind="wellness", ingest_date=DAY_2),
    ]
    sink = StreamingReadmissions(spark, str(tmp_path))
    raw_df = delivered(spark, "encounters", stays)
    replay_loads(sink, "encounters", raw_df, [[DAY_1]])
    assert rows(sink.read(), "encounter_id") == [("a",)]
    with crash_before_writing(sink.stays, monkeypatch):
        replay_loads(sink, "encounters", raw_df, [[DAY_2]])
    sink.follow(
        read_inbox_stream(spark, f"{tmp_path}/inbox", "encounters")
    ).awaitTermination()
    assert rows(sink.read()) == [] and rows(sink.stays.read(), "encounter_id") == [
        ("a",)
    ]


@pytest.mark.parametrize(
    "kind, folder", [(StreamingEncounters, "table"), (StreamingUtilization, "members")]
)
def test_batch_does_not_read_unaffected_year_partitions(spark, tmp_path, kind, folder):
    sink = kind(spark, str(tmp_path))
    encounters = [
        encounter("old", "p", "2019-01-01"),
        encounter("new", "p", "2024-01-01", ingest_date=DAY_2),
    ]
    replay_loads(
        sink, "encounters", delivered(spark, "encounters", encounters), [[DAY_1]]
    )
    (old_file,) = (tmp_path / folder / "_year=2019").glob("*.parquet")
    old_file.write_text("corrupted on purpose")
    replay_loads(
        sink, "encounters", delivered(spark, "encounters", encounters), [[DAY_2]]
    )
    assert rows(
        spark.read.parquet(f"{tmp_path}/{folder}/_year=2024"), "encounter_id"
    ) == [("new",)]


def test_two_address_changes_in_one_batch_add_two_versions_and_replay_is_idempotent(
    spark, tmp_path
):
    def make_patient(city, ingest_date):
        return {"id": "p", "city": city, "ingest_date": ingest_date}

    updates = [
        make_patient("b", DAY_2),
        make_patient("a", DAY_3),
        make_patient("A", date(2025, 4, 1)),
    ]
    sink = StreamingPatientHistory(spark, str(tmp_path))
    columns = ("effective_from", "effective_to", "city")
    _, merged, replayed = collect_batch_snapshots(
        spark,
        sink,
        "patients",
        [[make_patient("a", DAY_1)], updates, updates],
        *columns,
    )
    assert merged == [
        (at("2025-01-01"), at("2025-02-01"), "A"),
        (at("2025-02-01"), at("2025-03-01"), "B"),
        (at("2025-03-01"), None, "A"),
    ]
    assert replayed == merged


def test_bronze_ingests_each_row_exactly_once_across_restart(spark, archive):
    columns = SOURCE_COLUMNS["encounters"]
    bronze_df = stream_bronze_ingest(spark, archive)
    assert bronze_df.columns == [*columns, "_source_file", "_ingest_ts", "_run_date"]
    raw_df = read_raw_table(spark, archive, "encounters")
    assert rows(bronze_df, *columns, "date(_run_date)") == rows(
        raw_df, *blank_as_null(columns), "ingest_date"
    )
    has_lineage = (
        "_ingest_ts IS NOT NULL AND contains(_source_file, 'ingest_date=' || _run_date)"
    )
    assert set(rows(bronze_df, has_lineage)) == {(True,)}


def test_bronze_table_rejects_mixed_batch_and_streaming_ingestion(spark, lake):
    run_landing(
        lake,
        {
            table: delivered(spark, table, [{"id": "x"}])
            for table in ("payers", "providers")
        },
        DAY_1,
    )
    run_bronze(lake, DAY_1, at("2025-01-01"), ["payers"])
    ingest_landed_files(lake, "providers").awaitTermination()
    with pytest.raises(ValueError, match="batch loads"):
        ingest_landed_files(lake, "payers")
    with pytest.raises(ValueError, match="fed by a stream"):
        run_bronze(lake, DAY_1, at("2025-01-01"), ["providers"])

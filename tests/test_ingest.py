"""Tests for ingestion into the landing and bronze zones."""

from datetime import date
from pathlib import Path

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from carelake.jobs.queries import bronze_ingest_run_date
from carelake.jobs.stages import run_bronze, run_landing
from carelake.schemas import SOURCE_COLUMNS, SOURCE_TABLES
from carelake.sources.deliveries import filter_loaded_on, read_raw_table, read_exports
from carelake.sources.landing import HeaderMismatch, land_snapshot, scan_landing
from tests.support import (
    DAY_1,
    DAY_2,
    assert_same_rows,
    at,
    blank_as_null,
    delivered,
    create_df,
    rows,
)

INGEST_TS = at("2025-02-01 06:00")
# Synthetic values that cover CSV parsing edge cases.
EDGE_CASE_STRINGS = [
    *[
        "007",
        " padded ",
        " ",
        "\t",
        "a,b",
        '"',
        '""',
        'say "ah"',
        '"quoted"',
        '",',
        "\\",
        "end\\",
        '\\"',
        "\\\\,",
    ],
    *[
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "\r",
        "\n\n",
        "end\r\n",
        "#first",
        "null",
        "id",
        "é😷",
        "\ufeffmark",
    ],
    *["\x00", "\x00a", "a\x00b", "x" * 100_000],
]


def write_landing_file(lake, table, ingest_date, content, filename="export.csv"):
    partition_dir = Path(lake.path("landing", table, f"ingest_date={ingest_date}"))
    partition_dir.mkdir(parents=True, exist_ok=True)
    (partition_dir / filename).write_text(content)


def round_trip(spark, landing_path, records):
    land_snapshot(
        create_df(spark, "id string, payer_name string", records),
        landing_path,
        "payers",
        DAY_1,
    )
    return rows(scan_landing(spark, landing_path, "payers", DAY_1), "id", "payer_name")


def test_landing_round_trips_edge_case_strings(spark, lake):
    records = [(text, text) for text in EDGE_CASE_STRINGS] + [
        (None, None),
        ("id", "payer_name"),
    ] * 2
    assert_same_rows(
        round_trip(spark, lake.path("landing"), [*records, ("", "")]),
        [*records, (None, None)],
    )


@settings(
    max_examples=4,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(*[st.text("a,\"'\\ \t\r\n#é", min_size=1)] * 2),
        min_size=100,
        max_size=200,
    )
)
def test_landing_round_trips_random_strings(spark, lake, records):
    assert_same_rows(round_trip(spark, lake.path("landing"), records), records)


def test_export_without_multiline_values_is_read_in_multiple_partitions(
    spark, configure, tmp_path
):
    configure({"spark.sql.files.maxPartitionBytes": "1k"})
    for table in SOURCE_TABLES:
        (tmp_path / f"{table}.csv").write_text(
            "Id,NAME\n" + '007,"Mutual, Inc."\n' * 500
        )
    payers_df = read_exports(spark, str(tmp_path), DAY_1)["payers"]
    assert rows(payers_df) == [("007", "Mutual, Inc.", DAY_1)] * 500
    assert len(set(rows(payers_df, "spark_partition_id()"))) > 1


def test_read_exports_preserves_multiline_values_and_fails_on_malformed_records(
    spark, tmp_path
):
    for table in SOURCE_TABLES:
        (tmp_path / f"{table}.csv").write_text('Id,NAME\n1,"two\nlines, ""quoted"""\n')
    (tmp_path / "providers.csv").write_text("Id,NAME\n1,One\ncut short\n")
    exports = read_exports(spark, str(tmp_path), DAY_1)
    assert rows(exports["payers"]) == [("1", 'two\nlines, "quoted"', DAY_1)]
    with pytest.raises(Exception, match="MALFORMED"):
        exports["providers"].collect()


def test_landing_rerun_overwrites_only_matching_date_partition(spark, lake):
    def land_and_read_ids(run_date, *records):
        run_landing(
            lake, {"payers": delivered(spark, "payers", list(records))}, run_date
        )
        return rows(scan_landing(spark, lake.path("landing"), "payers"), "id")

    assert land_and_read_ids(
        None, {"id": "first"}, {"id": "wrong", "ingest_date": DAY_2}
    ) == [("first",), ("wrong",)]
    assert land_and_read_ids(None, {"id": "right", "ingest_date": DAY_2}) == [
        ("first",),
        ("right",),
    ]
    assert land_and_read_ids(DAY_2) == [("first",)]


def test_bronze_appends_rows_and_returns_appended_counts(lake):
    write_landing_file(
        lake, "payers", DAY_1, "Id,NAME,Note.1\n01,One,extra\n01,One,extra\n"
    )
    write_landing_file(lake, "payers", DAY_2, "Id,NAME,Note.1\n02,,\n")
    assert run_bronze(lake, DAY_2, INGEST_TS, ["payers"]) == {"payers": 1}
    assert run_bronze(lake, None, INGEST_TS, ["payers"]) == {"payers": 3}

    bronze_df = lake.read_table("bronze", "payers")
    assert bronze_df.columns == [
        "Id",
        "NAME",
        "Note.1",
        "_source_file",
        "_ingest_ts",
        "_run_date",
    ]
    assert rows(
        bronze_df,
        "Id",
        "NAME",
        "substring_index(_source_file, '/', -2)",
        "_ingest_ts",
        "_run_date",
    ) == [
        *[("01", "One", f"ingest_date={DAY_1}/export.csv", INGEST_TS, "all")] * 2,
        ("02", None, f"ingest_date={DAY_2}/export.csv", INGEST_TS, str(DAY_2)),
        ("02", None, f"ingest_date={DAY_2}/export.csv", INGEST_TS, "all"),
    ]


def test_bronze_appends_no_rows_for_header_only_file(lake):
    write_landing_file(lake, "payers", DAY_1, "id,payer_name\n")
    assert run_bronze(lake, DAY_1, INGEST_TS, ["payers"]) == {"payers": 0}
    assert rows(lake.read_table("bronze", "payers")) == []


def test_bronze_fails_before_any_append_when_landing_directory_is_missing(lake):
    write_landing_file(lake, "payers", DAY_1, "id,payer_name\n1,One\n")
    with pytest.raises(FileNotFoundError):
        run_bronze(lake, DAY_1, INGEST_TS)
    assert not any(lake.has_table("bronze", table) for table in SOURCE_TABLES)


def test_bronze_rejects_file_missing_required_column(lake):
    write_landing_file(lake, "payers", DAY_1, "id,title\n1,One\n")
    with pytest.raises(HeaderMismatch, match="payer_name"):
        run_bronze(lake, DAY_1, INGEST_TS, ["payers"])


def test_bronze_rejects_column_not_in_existing_schema(lake):
    write_landing_file(lake, "payers", DAY_1, "id,payer_name\n1,One\n")
    write_landing_file(lake, "payers", DAY_2, "id,payer_name,rating\n1,One,good\n")
    run_bronze(lake, DAY_1, INGEST_TS, ["payers"])
    with pytest.raises(HeaderMismatch, match="rating"):
        run_bronze(lake, DAY_2, INGEST_TS, ["payers"])


def test_bronze_fails_without_appending_when_headers_differ_across_files(lake):
    write_landing_file(lake, "payers", DAY_1, "id,payer_name\n1,One\n")
    write_landing_file(lake, "payers", DAY_2, "payer_name,id\nTwo,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        run_bronze(lake, None, INGEST_TS, ["payers"])
    assert not list(Path(lake.root).glob("bronze/**/*.parquet"))


def test_bronze_ingest_copies_latest_partition_with_lineage(spark, archive):
    latest_date = date(2026, 1, 1)
    columns = SOURCE_COLUMNS["encounters"]
    bronze_df = bronze_ingest_run_date(spark, archive)
    source_df = filter_loaded_on(
        read_raw_table(spark, archive, "encounters"), latest_date
    )
    assert rows(bronze_df, *columns) == rows(source_df, *blank_as_null(columns))
    lineage_exprs = [
        f"contains(_source_file, 'encounters/ingest_date={latest_date}/')",
        "_ingest_ts",
        "_run_date",
    ]
    assert set(rows(bronze_df, *lineage_exprs)) == {
        (True, at("2026-01-01"), "2026-01-01")
    }

"""Tests that jobs shuffle few unchanged rows and store IDs in about half their plain-text size."""

import gzip
from pathlib import Path

import pytest

from carelake.functions.text import packed_id
from carelake.jobs.erasure import erase_patients
from carelake.jobs.stages import run_bronze, run_landing
from carelake.operators.dedup import latest_per_key
from carelake.operators.joins import matching, not_matching
from carelake.plans import gold, silver
from carelake.plans.incremental import FactChanges
from carelake.schemas import SOURCE_COLUMNS
from carelake.sources.landing import scan_landing
from carelake.sources.scratch import materialize
from carelake.streaming.encounters import StreamingEncounters
from carelake.streaming.inbox import replay_loads
from tests.support import DAY_1, DAY_2, DAY_3, at, create_df, rows

NUM_ENCOUNTERS = 20_000
# Uncompressed size of one column of UUID strings.
ID_BYTES = 36 * NUM_ENCOUNTERS


def visits(spark, num_rows=NUM_ENCOUNTERS, ingest_date=DAY_1, kind="wellness"):
    """Generate raw encounters, each with unique synthetic encounter, patient and provider UUIDs."""
    uuid_template = "regexp_replace(md5('{}' || id), '(.{{8}})(.{{4}})(.{{4}})(.{{4}})(.*)', '$1-$2-$3-$4-$5')"
    exprs = {name: uuid_template.format(name) for name in ("id", "patient", "provider")}
    exprs |= {
        "start_at": "'2024-01-01'",
        "encounterclass": f"'{kind}'",
        "total_claim_cost": f"'{ingest_date.month}'",
    }
    columns = [
        f"string({exprs.get(name, 'NULL')}) AS {name}"
        for name in SOURCE_COLUMNS["encounters"]
    ]
    return spark.range(num_rows, numPartitions=2).selectExpr(
        *columns, f"DATE '{ingest_date}' AS ingest_date"
    )


def get_stored_bytes(directory) -> int:
    return sum(file.stat().st_size for file in Path(directory).rglob("part-*"))


@pytest.fixture
def shuffled_bytes(spark, configure):
    """Disable automatic broadcast joins and return a function that measures an action's shuffle write in bytes."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    local_dirs = list(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    def get_file_size(file):
        try:
            return file.stat().st_size
        except FileNotFoundError:
            return 0

    def measure_shuffle_bytes(action):
        files_before = list_shuffle_files()
        action()
        return sum(map(get_file_size, list_shuffle_files() - files_before))

    return measure_shuffle_bytes


def test_erasure_does_not_shuffle_unaffected_patients(spark, lake, shuffled_bytes):
    run_landing(lake, {"encounters": visits(spark)}, DAY_1)
    run_bronze(lake, DAY_1, at("2025-01-01"), ["encounters"])
    erasure_ids_df = visits(spark, 50).selectExpr("patient AS patient_id")
    assert shuffled_bytes(lambda: erase_patients(lake, erasure_ids_df)) < ID_BYTES / 2
    assert (
        scan_landing(spark, lake.path("landing"), "encounters").count()
        == NUM_ENCOUNTERS - 50
    )
    assert lake.read_table("bronze", "encounters").count() == NUM_ENCOUNTERS - 50
    assert get_stored_bytes(lake.path("landing")) < 2.2 * ID_BYTES


def test_erasure_preserves_csv_headers_and_rewrites_only_affected_partitions(
    spark, lake
):
    header = "patient,encounter,code,description,base_cost"
    csv_by_day = {
        DAY_1: f"{header}\ngone,e,1,a,1\n",
        DAY_2: f"{header}\nkept,f,2,b,2\n",
        DAY_3: f"spare.note,{header.upper()}\nx,gone,g,3,c,3\ny,kept,h,4,d,4\n",
    }
    partition_dirs = {
        day: Path(lake.path("landing", "procedures", f"ingest_date={day}"))
        for day in csv_by_day
    }
    for day, partition_dir in partition_dirs.items():
        partition_dir.mkdir(parents=True)
        (partition_dir / "export.csv").write_text(csv_by_day[day])
    erase_patients(lake, create_df(spark, "patient_id string", [("gone",)]))

    def read_lines(day):
        contents = [
            gzip.decompress(file.read_bytes()).decode()
            for file in partition_dirs[day].glob("*.csv.gz")
        ]
        return {line for text in contents for line in text.splitlines()}

    assert [
        day for day in csv_by_day if (partition_dirs[day] / "export.csv").exists()
    ] == [DAY_2]
    assert read_lines(DAY_1) == {header}
    assert read_lines(DAY_3) == {f"spare.note,{header.upper()}", "y,kept,h,4,d,4"}


def test_semi_and_anti_joins_do_not_shuffle_unmatched_rows(spark, shuffled_bytes):
    for join_fn in (matching, not_matching):
        result_df = join_fn(visits(spark), visits(spark, 50), ["id"])
        assert shuffled_bytes(result_df.toArrow) < ID_BYTES / 10


@pytest.mark.parametrize("words", [1, 30, 500_000])
def test_results_are_exact_regardless_of_bloom_filter_saturation(
    spark, monkeypatch, words
):
    monkeypatch.setattr("carelake.operators.sieve.FILTER_WORDS", words)
    keys = [None, *range(900)]
    updated_keys = [None, *range(0, 900, 3)]
    initial_df = create_df(spark, "key int, load int", [(key, 1) for key in keys])
    updates_df = create_df(
        spark, "key long, load int", [(key, 2) for key in updated_keys]
    )
    assert rows(matching(initial_df, updates_df, ["key"])) == [
        (key, 1) for key in updated_keys
    ]
    assert rows(not_matching(initial_df, updates_df, ["key"])) == [
        (key, 1) for key in keys if key not in updated_keys
    ]
    latest_df = latest_per_key(
        initial_df.union(updates_df), ["key"], ["load"], few_repeats=True
    )
    assert rows(latest_df) == [(key, 2 if key in updated_keys else 1) for key in keys]


def test_writing_clustered_table_does_not_shuffle(spark, lake, shuffled_bytes):
    table = lake.table("silver", "encounters")
    assert (
        shuffled_bytes(lambda: table.replace(silver.validate_encounters(visits(spark))))
        == 0
    )
    assert table.read().count() == NUM_ENCOUNTERS
    assert get_stored_bytes(table.path) < 2 * ID_BYTES


def test_cleaning_shuffles_full_rows_only_for_duplicate_ids(spark, shuffled_bytes):
    cleaned_df = silver.clean_encounters(visits(spark).union(visits(spark, 50, DAY_2)))
    assert shuffled_bytes(cleaned_df.toArrow) < ID_BYTES
    assert rows(cleaned_df.groupBy("total_claim_cost").count()) == [
        (1.0, NUM_ENCOUNTERS - 50),
        (2.0, 50),
    ]


def test_each_bronze_ingestion_is_stored_compactly(spark, lake):
    run_landing(lake, {"encounters": visits(spark)}, DAY_1)
    for num_ingestions in (1, 2):
        assert run_bronze(lake, DAY_1, at("2025-01-01"), ["encounters"]) == {
            "encounters": NUM_ENCOUNTERS
        }
        assert get_stored_bytes(lake.path("bronze")) < num_ingestions * 2 * ID_BYTES


def test_small_batch_does_not_shuffle_streaming_table(spark, tmp_path, shuffled_bytes):
    sink = StreamingEncounters(spark, str(tmp_path))
    replay_loads(sink, "encounters", visits(spark), [[DAY_1]])
    assert get_stored_bytes(tmp_path / "inbox") < 2 * ID_BYTES
    assert (
        shuffled_bytes(
            lambda: replay_loads(
                sink, "encounters", visits(spark, 50, DAY_2), [[DAY_2]]
            )
        )
        < ID_BYTES / 2
    )
    assert rows(sink.read().groupBy("total_claim_cost").count()) == [
        (1.0, NUM_ENCOUNTERS - 50),
        (2.0, 50),
    ]


def test_fact_upsert_does_not_shuffle_unaffected_patients(spark, lake, shuffled_bytes):
    fact_table = lake.table("gold", "fact_encounters")
    fact_table.replace(
        gold.fact_encounters(
            silver.validate_encounters(visits(spark, kind="inpatient"))
        )
    )
    updates_df = materialize(visits(spark, 50, DAY_2, "inpatient"))
    assert (
        shuffled_bytes(lambda: FactChanges.of(fact_table, updates_df).apply())
        < ID_BYTES / 2
    )
    assert rows(fact_table.read().groupBy("total_claim_cost").count()) == [
        (1.0, NUM_ENCOUNTERS - 50),
        (2.0, 50),
    ]


def test_distinct_patient_count_shuffles_less_than_uncompressed_id_size(
    spark, shuffled_bytes
):
    utilization_df = gold.agg_utilization_monthly(
        gold.with_length_of_stay(silver.validate_encounters(visits(spark)))
    )
    assert shuffled_bytes(utilization_df.toArrow) < ID_BYTES
    assert rows(utilization_df, "patients") == [(NUM_ENCOUNTERS,)]


def test_packed_ids_do_not_collide(spark):
    # Synthetic UUIDs: the first decodes to "j" * 16, and the next two differ only in a byte that is invalid UTF-8.
    uuids = [
        f"6a6a6a6a-6a6a-6a6a-6a6a-6a6a6a6a6a{last_byte}"
        for last_byte in ("6a", "fe", "ff")
    ]
    ids = [
        *uuids,
        uuids[0].upper(),
        uuids[0].replace("-", ""),
        f"{uuids[0]}\n",
        f"{uuids[0]} ",
        "j" * 16,
        "",
        " ",
    ]
    fact_df = create_df(
        spark,
        "encounter_id string, total_claim_cost double",
        [(key, 1.0) for key in [*ids, None]],
    )
    assert rows(fact_df, f"count(DISTINCT {packed_id('encounter_id')})") == [
        (len(ids),)
    ]
    conditions_df = fact_df.selectExpr(
        "encounter_id", "encounter_id AS patient_id", "'flu' AS condition_desc"
    )
    assert rows(gold.agg_cost_by_condition(conditions_df, fact_df)) == [
        ("flu", len(ids), len(ids), len(ids), 1.0)
    ]

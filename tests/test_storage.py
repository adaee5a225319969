"""Tests for table storage and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from carelake.schemas import INT, STRING, record
from carelake.sources.lake import Lake
from carelake.sources.scratch import materialize, new_scratch_path
from carelake.sources.table import PartitionedTable
from tests.support import assert_same_rows, at, create_df, rows


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(
        spark,
        str(tmp_path / "table"),
        record(key=STRING, value=INT),
        {"_tens": "value DIV 10"},
    )


def create_key_value_df(spark, *records):
    return create_df(spark, "key string, value int", list(records))


def test_unwritten_table_is_empty(table):
    assert not table.partitions()
    assert table.read().columns == ["key", "value"]
    assert rows(table.read()) == []


def test_upsert_is_idempotent_and_matches_reference_dict(spark, table):
    expected = {}
    for changes in [
        {},
        {"a": 1, "b": 11, None: 21},
        {"a": 22, "b": None},
        {"b": 3, "absent": None},
        {None: None},
    ]:
        keys_df = create_df(spark, "key string", [(key,) for key in changes])
        for _ in range(2):
            table.upsert(
                create_key_value_df(spark, *changes.items()).filter(
                    "value IS NOT NULL"
                ),
                keys_df,
            )
        expected |= changes
        assert_same_rows(
            rows(table.read()),
            [(key, value) for key, value in expected.items() if value is not None],
        )


def test_upsert_rewrites_only_affected_partitions(spark, table):
    table.replace(create_key_value_df(spark, ("a", 1), ("b", 11), ("c", 21)))
    files_before = set(Path(table.path).rglob("*.parquet"))
    table.upsert(
        create_key_value_df(spark, ("a", 12)), create_df(spark, "key string", [("a",)])
    )
    assert {file.parent.name for file in files_before if file.exists()} == {"_tens=2"}


def test_replace_clears_stale_partitions(spark, table):
    table.replace(create_key_value_df(spark, ("a", 1), ("b", 11)))
    table.replace(create_key_value_df(spark, ("c", 12)))
    assert rows(table.read()) == [("c", 12)]
    table.replace(table.read().limit(0))
    assert rows(table.read()) == []


def test_replace_handles_nulls_and_special_characters_in_partition_values(
    spark, tmp_path
):
    table = PartitionedTable(
        spark, str(tmp_path), record(key=STRING, value=INT), {"_key": "key"}
    )
    for value in (1, 2):
        table.replace(create_key_value_df(spark, (None, value), ("a:b/%41", value)))
    assert rows(table.read()) == [(None, 2), ("a:b/%41", 2)]


def test_failed_write_preserves_existing_rows(spark, table):
    table.replace(create_key_value_df(spark, ("a", 1), ("b", 11)))
    failing_df = spark.range(40).selectExpr(
        "IF(id < 39, 'x', raise_error('bad disk')) AS key", "int(id) AS value"
    )
    with pytest.raises(Exception, match="bad disk"):
        table.replace(failing_df)
    assert rows(table.read()) == [("a", 1), ("b", 11)]


def test_partition_period_is_fixed_at_lake_creation(spark, tmp_path):
    timestamps = [
        at(ts)
        for ts in ("2023-12-31 23:59", "2024-01-01", "2024-12-31 23:59", "2025-01-01")
    ]
    Lake.create(spark, str(tmp_path), period_months=3)
    lake = Lake(spark, str(tmp_path))
    table = lake.table("silver", "encounters")
    table.replace(
        create_df(
            spark,
            "start_ts timestamp, encounter_class string",
            [(ts, None) for ts in timestamps],
        )
    )
    assert table.partitions() == {
        f"_period={month}" for month in (202310, 202401, 202410, 202501)
    }
    assert rows(table.read(where=lake.periods.holding(2024, 2024)), "start_ts") == [
        (timestamps[1],),
        (timestamps[2],),
    ]
    with pytest.raises(ValueError, match="only for a new lake"):
        Lake.create(spark, str(tmp_path), period_months=1)


def test_reading_missing_table_raises(lake):
    with pytest.raises(FileNotFoundError, match="gold.dim_payer"):
        lake.read_table("gold", "dim_payer")


def test_replace_table_overwrites_schema(spark, lake):
    lake.replace_table(create_df(spark, "old int", [(1,), (2,)]), "serving", "t")
    lake.replace_table(create_df(spark, "new string", [("x",)]), "serving", "t")
    assert lake.read_table("serving", "t").columns == ["new"]
    assert rows(lake.read_table("serving", "t")) == [("x",)]


@pytest.mark.parametrize("zone, name", [("bronze", "payers"), ("silver", "patients")])
def test_history_tables_cannot_be_replaced(spark, lake, zone, name):
    with pytest.raises(ValueError, match="can't be replaced"):
        lake.replace_table(spark.range(1), zone, name)


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(3))
    assert rows(materialized_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "rows")

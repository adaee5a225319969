"""Test that shards are balanced ranges of a valid Hilbert curve and support pruning on every dimension."""

import itertools
from collections import defaultdict
from datetime import date

import numpy as np
import pyarrow.parquet as pq
import pytest

from carelake.llm.sharding import (
    hilbert_index,
    hilbert_shards,
    shard_manifest,
    write_shards,
)
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, rows


def assert_balanced_and_contiguous(sharded_df, num_shards: int) -> None:
    sizes_by_shard = defaultdict(list)
    for shard, slot, size in rows(
        sharded_df, "shard", "slot", "coalesce(octet_length(text), 0) + 1"
    ):
        assert slot == len(sizes_by_shard[shard]) and 0 <= shard < num_shards
        sizes_by_shard[shard].append(size)
    sizes = [size for row_sizes in sizes_by_shard.values() for size in row_sizes]
    assert all(
        abs(sum(sizes_by_shard[shard]) - sum(sizes) / num_shards) <= max(sizes)
        for shard in range(num_shards)
    )


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_grid_splits_into_square_shards_regardless_of_column_scale(spark, tmp_path):
    grid_df = spark.range(1024).selectExpr(
        "id AS doc_id",
        "'text' AS text",
        "pow(id % 32 - 9, 5) AS x",
        "date_add(DATE '2024-01-01', int(id / 32)) AS day",
    )
    write_shards(hilbert_shards(grid_df, ["x", "day"], 16), str(tmp_path / "shards"))
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    manifest = shard_manifest(stored_df, ["x", "day"]).collect()
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 16 and {
        shard.rows for shard in manifest
    } == {64}
    assert sum(shard.least.x <= -32 <= shard.greatest.x for shard in manifest) == 4
    assert (
        sum(
            shard.least.day <= date(2024, 1, 20) <= shard.greatest.day
            for shard in manifest
        )
        == 4
    )


def test_large_shard_splits_into_files_of_contiguous_slots(spark, tmp_path):
    sharded_df = (
        spark.range(260)
        .selectExpr("IF(id < 250, 0, 2) AS shard", "id % 250 AS slot")
        .repartition(4)
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=100)
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    slot_ranges = [range(100), range(100, 200), range(200, 250), range(10)]
    assert [pq.read_table(file)["slot"].to_pylist() for file in files] == list(
        map(list, slot_ranges)
    )
    write_shards(sharded_df.limit(0), str(tmp_path / "empty"))
    assert not list(tmp_path.glob("empty/shard=*"))


def test_skewed_cell_is_split_independently_of_partitioning(spark, configure):
    df = spark.range(3000).selectExpr(
        "id AS doc_id",
        "repeat('é', IF(id % 2 = 0, 90, int(id % 9))) AS text",
        "IF(id % 4 > 0, 'a', string(id)) AS s",
    )
    sharded_df = hilbert_shards(df, ["s"], 16)
    assert_balanced_and_contiguous(sharded_df, 16)
    expected = rows(sharded_df)
    configure({"spark.sql.shuffle.partitions": "3"})
    assert rows(hilbert_shards(df.repartition(5), ["s"], 16)) == expected


def test_handles_edge_case_rows(spark):
    data = [
        (1, None, None, None),
        (None, "", "", float("nan")),
        (2, "x" * 10**6, "a b", float("-inf")),
        *[(3, "again", "a", 0.0)] * 3,
    ]
    df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string, s string, x double", data),
        "shard",
        "rows",
    )
    sharded_df = hilbert_shards(df, ["s", "x", "position"], 16)
    assert rows(sharded_df, "doc_id", "rows") == [
        (doc_id, "rows") for doc_id in (None, 1, 2, 3, 3, 3)
    ]
    assert_balanced_and_contiguous(sharded_df, 16)
    assert rows(hilbert_shards(df.limit(0), ["s", "x"], 16)) == []

"""Exact corpus-wide counts of hashed keys, such as shingles, terms and n-grams, joined back to the documents.

One Spark row per occurrence would shuffle many times the corpus size. Instead, documents are hash-partitioned
into evenly sized blocks. Each block pre-aggregates its keys and emits one compressed row of *partial counts* per
bucket of the key space. A key is therefore shuffled at most once per block, regardless of its frequency.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from carelake.llm.arrays import lengths_to_offsets, pack, run_starts, unpack
from carelake.llm.frames import partitions_for
from carelake.llm.text import slice_batches

# A task needs about 20x its block's text size in Python memory.
MIN_BLOCK_BYTES = 8 * 2**20
# Above 250 GB, block size grows with the square root of corpus size, so each count row still covers this much text.
MIN_TEXT_BYTES_PER_COUNT_ROW = 256
# Sentinel block ID for stored counts, which contribute to the totals but don't need totals returned.
NO_BLOCK = -1
KEY_COUNTS_SCHEMA = "block int, bucket int, payload binary"

# Returns a block's distinct keys in ascending order, and their counts.
KeyCounter = Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]


def total_text_bytes(documents: DataFrame) -> int:
    """Return the total text size in bytes, plus a per-row overhead so that empty rows also count."""
    return documents.selectExpr(
        "coalesce(sum(coalesce(octet_length(text), 0) + 32), 0)"
    ).first()[0]


def group_by_partition_id(
    df: DataFrame, partition_col: str, num_partitions: int
) -> GroupedData:
    """Group by a column of IDs below `num_partitions`. Hash partitioning would put several IDs in one task."""
    return df.repartitionById(num_partitions, partition_col).groupBy(partition_col)


@dataclass(frozen=True)
class KeyCounts:
    """Key counts as `KEY_COUNTS_SCHEMA` rows, with the key space split into `buckets` ranges."""

    rows: DataFrame
    buckets: int

    def answered(self, with_sums: bool = False) -> DataFrame:
        """Return each block's count rows, with payloads that hold only the global totals of their keys.

        `with_sums` adds a `NO_BLOCK` row per bucket with all its keys and totals, which can be stored and reused.
        """

        def aggregate_bucket(partial_counts: pa.Table) -> pa.Table:
            unpacked = [
                unpack(payload, 2) for payload in partial_counts["payload"].to_pylist()
            ]
            keys, counts = np.concatenate(unpacked, axis=1)
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            sums = np.bincount(inverse, counts)
            block_totals = np.split(
                sums[inverse],
                lengths_to_offsets([partial.shape[1] for partial in unpacked])[1:-1],
            )
            block_ids = partial_counts["block"].to_pylist()
            payloads = {
                block: pack(totals)
                for block, totals in zip(block_ids, block_totals)
                if block != NO_BLOCK
            }
            if with_sums:
                payloads[NO_BLOCK] = pack(unique_keys, sums)
            return _build_count_rows(
                list(payloads),
                [partial_counts["bucket"][0].as_py()] * len(payloads),
                list(payloads.values()),
            )

        return group_by_partition_id(self.rows, "bucket", self.buckets).applyInArrow(
            aggregate_bucket, KEY_COUNTS_SCHEMA
        )


@dataclass(frozen=True)
class Blocks:
    """Rows split into `count` partitions, with the partition ID in the `block` column."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, rows: DataFrame, total_bytes: int, *key_cols: str) -> "Blocks":
        """Hash-partition rows by `key_cols`, so a retried task receives the same rows."""
        block_bytes = max(
            MIN_BLOCK_BYTES, math.sqrt(total_bytes * MIN_TEXT_BYTES_PER_COUNT_ROW)
        )
        num_blocks = partitions_for(rows.sparkSession, total_bytes, block_bytes)
        assigned_df = rows.withColumn(
            "block", F.pmod(F.xxhash64(*key_cols), F.lit(num_blocks)).cast("int")
        )
        return cls(assigned_df.repartitionById(num_blocks, "block"), num_blocks)

    def apply(self, func: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block and return the resulting rows."""
        return self.rows.groupBy("block").applyInArrow(func, schema)

    def tally(self, count_keys: KeyCounter, buckets: int | None = None) -> KeyCounts:
        """Compute each block's partial counts with `count_keys`, which must not depend on row order."""
        buckets = buckets or self.count

        def count_block(block: pa.Table) -> pa.Table:
            keys, counts = count_keys(block)
            bucket_ids = ((keys >> 32) * np.uint64(buckets) >> 32).astype(np.int32)
            starts = run_starts(bucket_ids)
            payloads = [
                pack(keys[start:end], counts[start:end])
                for start, end in zip(starts, [*starts[1:], len(keys)])
            ]
            return _build_count_rows(
                [block["block"][0].as_py()] * len(starts), bucket_ids[starts], payloads
            )

        return KeyCounts(self.apply(count_block, KEY_COUNTS_SCHEMA), buckets)

    def with_totals(
        self,
        totals_df: DataFrame,
        func: Callable[[pa.Table, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply `func` to each block and the global totals of its keys, which are passed in key order."""

        def apply_with_totals(block: pa.Table, block_totals: pa.Table) -> pa.Table:
            totals = [
                unpack(payload, 1)[0]
                for payload in block_totals.sort_by("bucket")["payload"].to_pylist()
            ]
            return func(
                block,
                np.concatenate([np.empty(0, np.uint64), *totals]).astype(np.int64),
            )

        totals_by_block = group_by_partition_id(totals_df, "block", self.count)
        return (
            self.rows.groupBy("block")
            .cogroup(totals_by_block)
            .applyInArrow(apply_with_totals, schema)
        )


def _build_count_rows(blocks, buckets, payloads) -> pa.Table:
    columns = [
        pa.array(blocks, pa.int32()),
        pa.array(buckets, pa.int32()),
        pa.array(payloads, pa.binary()),
    ]
    return pa.table(columns, ["block", "bucket", "payload"])


def histogram(
    rows: DataFrame,
    get_bin_indices: Callable[[pa.RecordBatch], np.ndarray],
    num_bins: int,
) -> np.ndarray:
    """Count how often `get_bin_indices` returns each of `num_bins` bins. `rows` must have a `text` column.

    Each task builds a partial histogram, then each bucket of contiguous bins is summed in a separate task.
    """
    num_buckets = min(num_bins, partitions_for(rows.sparkSession, num_bins, 2**20))

    def count_bins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_bins, np.int64)
        for batch in slice_batches(batches):
            np.add.at(counts, get_bin_indices(batch), 1)
        payloads = [
            pack(bucket_counts) for bucket_counts in np.array_split(counts, num_buckets)
        ]
        yield from _build_count_rows(
            [NO_BLOCK] * num_buckets, range(num_buckets), payloads
        ).to_batches()

    def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {}
        for batch in batches:
            for bucket, payload in zip(
                batch["bucket"].to_pylist(), batch["payload"].to_pylist()
            ):
                totals[bucket] = totals.get(bucket, 0) + unpack(payload, 1)[0]
        yield from _build_count_rows(
            [NO_BLOCK] * len(totals), list(totals), list(map(pack, totals.values()))
        ).to_batches()

    counts = np.zeros(num_bins, np.int64)
    bucket_views = np.array_split(counts, num_buckets)
    for row in (
        rows.mapInArrow(count_bins, KEY_COUNTS_SCHEMA)
        .repartitionById(num_buckets, "bucket")
        .mapInArrow(merge_counts, KEY_COUNTS_SCHEMA)
        .collect()
    ):
        bucket_views[row.bucket][:] = unpack(row.payload, 1)[0]
    return counts

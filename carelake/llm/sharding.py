"""Sharding along a Hilbert curve, so that readers can prune shards by any of several metadata columns."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, TimestampType

from carelake.llm.arrays import lengths_to_offsets
from carelake.llm.frames import store, unwrap_row, wrap_row
from carelake.llm.ranges import Ranges, find_range_index, to_sortable_hex

# Estimated size of one distinct value during ranking.
KEY_BYTES = 100


def hilbert_shards(
    documents: DataFrame, dimensions: Sequence[str], num_shards: int, bits: int = 8
) -> DataFrame:
    """Add each row's zero-based `shard` id and `slot`, its consecutive zero-based index within the shard.

    Each of the `dimensions` columns is quantized to `bits` bits by exact rank. Rows are sorted by the Hilbert
    index of their grid cell and split into ranges of equal size, where a row's size is the UTF-8 byte length
    of its `text` plus 1. A shard deviates from the mean size by less than the size of the largest row.

    Null dimension values sort first, and null text counts as zero bytes. Rows in a cell are ordered by a hash of the
    text and the nullable `doc_id`; a shard boundary can fall inside a cell, so skewed cells are split as well.
    Duplicate rows get distinct slots. Existing `shard` and `slot` columns are overwritten. With fewer rows
    than shards, some shards are empty.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "There must be a shard and a dimension, and at most 63 bits over all dimensions."
        )
    wrapped_df = wrap_row(
        documents,
        keys=F.array(
            *(
                _sort_key(name, documents.select(name).schema[0].dataType)
                for name in dimensions
            )
        ),
        bytes=F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
        rows=F.lit(1),
        tie=F.concat(
            to_sortable_hex(F.xxhash64("text")), to_sortable_hex(F.xxhash64("doc_id"))
        ),
    )
    narrow_df = store(wrapped_df.drop("row"))
    num_rows, total_bytes = narrow_df.selectExpr(
        "greatest(count(*), 1)", "coalesce(sum(bytes), 1)"
    ).first()

    @F.arrow_udf("long")
    def hilbert_index_udf(cells: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_index(cells.flatten().to_numpy().reshape(-1, len(dimensions)), bits)
        )

    position = F.concat(
        to_sortable_hex(
            hilbert_index_udf(
                _quantize_dimensions(narrow_df, num_rows, len(dimensions), bits)
            )
        ),
        "tie",
    )
    positioned_df = store(narrow_df.select("bytes", "rows", position.alias("position")))
    ranges = Ranges.of(
        positioned_df,
        total_bytes,
        weight=f"int(ceil(bytes / {total_bytes / num_rows}D))",
    )
    shard = F.expr(
        f"int(CAST(2 * bytes_before + bytes AS DECIMAL(20)) * {num_shards} DIV {2 * total_bytes})"
    )

    def assign_shards(df: DataFrame) -> DataFrame:
        return ranges.sums_before(df, ["bytes", "rows"]).withColumn("shard", shard)

    shard_offsets = dict(
        assign_shards(ranges.outline)
        .groupBy("shard")
        .agg(F.min("rows_before"))
        .collect()
    )
    shard_offset = F.get(
        _long_array_literal(
            [shard_offsets.get(shard_id, 0) for shard_id in range(num_shards)]
        ),
        "shard",
    )
    sharded_df = assign_shards(
        wrapped_df.withColumn("position", position).drop("keys", "tie")
    )
    return unwrap_row(
        sharded_df.withColumn("slot", F.col("rows_before") - shard_offset),
        ["shard", "slot"],
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write Parquet partitioned by shard to a new `path`, with up to `rows_per_file` consecutive slots per file.

    Each file is written by its own task, regardless of shard size. A file covers a contiguous range of the curve,
    so its statistics also allow data skipping within a shard. Only each shard's maximum slot is collected.
    """
    max_slots = dict(sharded_df.groupBy("shard").agg(F.max("slot")).collect())
    files_per_shard = [
        max_slots.get(shard, 0) // rows_per_file + 1
        for shard in range(max(max_slots, default=0) + 1)
    ]
    file_index = F.get(
        _long_array_literal(lengths_to_offsets(files_per_shard)), "shard"
    ) + F.expr(f"slot DIV {rows_per_file}")
    partitioned_df = sharded_df.repartitionById(
        sum(files_per_shard), file_index.cast("int")
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard"
    )


def shard_manifest(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's row count (`rows`) and the min (`least`) and max (`greatest`) of every dimension."""
    min_values, max_values = (
        F.struct(*(agg_fn(name).alias(name) for name in dimensions))
        for agg_fn in (F.min, F.max)
    )
    return sharded_df.groupBy("shard").agg(
        F.count("*").alias("rows"),
        min_values.alias("least"),
        max_values.alias("greatest"),
    )


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each row of coordinates, using the algorithm of Skilling (2004)."""
    axes = [column.astype(np.int64) for column in cells.T]
    high_bits = [1 << power for power in range(bits - 1, 0, -1)]
    for bit in high_bits:
        for axis in axes:
            is_set = (axis & bit) != 0
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & (bit - 1))
            axes[0] ^= np.where(is_set, bit - 1, swap_mask)
            axis ^= swap_mask
    index = np.zeros(len(cells), np.int64)
    for power in reversed(range(bits)):
        for axis in axes:
            # Decode the interleaved bits as a Gray code: each output bit is the input bit XOR the previous output bit.
            index = index << 1 | (axis >> power ^ index) & 1
    return index


def _sort_key(name: str, data_type: DataType) -> Column:
    """Build an order-preserving hex key for a column, nulls first. Numbers keep about 12 significant digits."""
    value = F.col(name)
    if isinstance(data_type, (NumericType, TimestampType)):
        clamped = F.least(F.greatest(value.cast("double"), F.lit(-1e308)), F.lit(1e308))
        key = to_sortable_hex(
            (F.signum(clamped) * F.log1p(F.abs(clamped)) * 2.0**50).cast("long") + 2**62
        )
    else:
        key = F.hex(value.cast("string"))
    return F.when(value.isNull(), "0").otherwise(F.concat(F.lit("1"), key))


def _quantize_dimensions(
    narrow_df: DataFrame, rows: int, num_dimensions: int, bits: int
) -> Column:
    """Quantize each dimension by scaling its value's midrank to `bits` bits. Collects one row per dimension and level."""
    key_counts_df = (
        narrow_df.select(F.posexplode("keys").alias("dimension", "key"))
        .groupBy("dimension", "key")
        .count()
    )
    positioned_df = store(
        key_counts_df.withColumn(
            "position", F.concat(to_sortable_hex(F.col("dimension")), "key")
        ),
        rows,
    )
    level_boundaries = (
        Ranges.of(positioned_df, positioned_df.count() * KEY_BYTES)
        .sums_before(positioned_df, ["count"], ["dimension"])
        .groupBy(
            "dimension",
            F.expr(f"floor((count_before + count / 2) / {rows} * {2**bits}) AS level"),
        )
        .agg(F.min("key").alias("key"))
        .collect()
    )

    def quantize(dimension: int) -> Column:
        boundaries = sorted(
            (row.key, row.level)
            for row in level_boundaries
            if row.dimension == dimension
        ) or [("0", 0)]
        keys, levels = zip(*boundaries)
        return F.get(
            _long_array_literal(levels),
            find_range_index(keys[1:], F.col("keys")[dimension]),
        )

    return F.array(*map(quantize, range(num_dimensions)))


def _long_array_literal(numbers: Sequence[int]) -> Column:
    return F.split(F.lit(" ".join(map(str, numbers))), " ").cast("array<long>")

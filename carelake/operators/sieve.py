"""Map-side Bloom filtering, so that only rows that may match a set of keys are shuffled.

The keys are added to a bounded-size Bloom filter, which is broadcast. It has no false negatives. The false positive
rate is about 4% at five million keys and grows beyond that, so an exact check must follow.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.grouping import aggregate

# The filter stores one row per non-zero 64-bit word. All bits of a key are in the same word.
FILTER_WORDS = 500_000
BITS_PER_KEY = 4


def key_hash_expr(keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes string or integer keys, which may be null."""
    return f"xxhash64({', '.join(f'string({key})' for key in keys)})"


def _word_index_expr(hash_col: str) -> str:
    return f"pmod(shiftright({hash_col}, {6 * BITS_PER_KEY}), {FILTER_WORDS})"


def _bit_mask_expr(hash_col: str) -> str:
    return f"({' | '.join(f'shiftleft(1L, int(shiftright({hash_col}, {6 * n}) & 63))' for n in range(BITS_PER_KEY))})"


def flag_bloom_candidates(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true where `key_hash_expr(keys)` is in the single column of `hashes` or is a false positive."""
    bloom_filter = aggregate(
        hashes.toDF("hash"),
        [f"{_word_index_expr('hash')} AS _word"],
        _bits=f"bit_or({_bit_mask_expr('hash')})",
    )
    hashed = rows.selectExpr("*", f"{key_hash_expr(keys)} AS _hash")
    probed = hashed.join(
        F.broadcast(bloom_filter),
        F.expr(f"{_word_index_expr('_hash')} = _word"),
        "left",
    )
    return probed.selectExpr(
        "* EXCEPT (_hash, _word, _bits)",
        f"({_bit_mask_expr('_hash')} & ~_bits) <=> 0 AS {flag_col}",
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into candidates and definite non-matches. Each re-reads the inputs, which must be deterministic."""
    flagged = flag_bloom_candidates(rows, keys, hashes, "_candidate")
    return flagged.filter("_candidate").drop("_candidate"), flagged.filter(
        "NOT _candidate"
    ).drop("_candidate")

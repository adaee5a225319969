"""Tests for message encoding round trips and exact hash grouping."""

import numpy as np
import pyarrow as pa
import pytest
from numpy.testing import assert_array_equal

from carelake.llm.arrays import CHUNK_LENGTH, group_hashes, apply_in_chunks
from carelake.llm.parcels import (
    encode_responses,
    encode_messages,
    filter_by_depth,
    decode_messages,
    decode_responses,
)


@pytest.mark.parametrize("buckets", [1, 7, 5000])
@pytest.mark.parametrize("size", [0, 1, 3000])
def test_keys_and_values_round_trip(buckets, size):
    rng = np.random.default_rng(size)
    boundary_keys = np.array([2**64 - 1, 0, 0, 2**40 - 1, 2**40], np.uint64)
    keys = np.sort(
        np.append(boundary_keys, rng.integers(0, 2**64, size, np.uint64))[:size]
    )
    values = rng.choice([0, 1, 254, 255, 256, 2**40], (2, size))
    encoded = pa.concat_tables(
        [
            encode_messages(2, 9, buckets, keys, *values),
            encode_messages(3, 9, buckets, keys),
        ]
    )
    messages = filter_by_depth(encoded.take(rng.permutation(len(encoded))), 2)
    for actual, expected in zip(
        decode_messages(messages, 2), (keys, *values), strict=True
    ):
        assert_array_equal(actual, expected)
    assert_array_equal(decode_responses(encode_responses(messages, *values), 2), values)


def test_key_and_count_encode_to_seven_bytes():
    keys = np.sort(np.random.default_rng(1).integers(0, 2**64, 500_000, np.uint64))
    assert encode_messages(
        1, 0, 40, keys, np.ones(len(keys), np.int64)
    ).nbytes < 7.05 * len(keys)


@pytest.mark.parametrize("size", [0, 1, 4096])
@pytest.mark.parametrize("varying_bits", [2**64 - 1, 0xF00000000000000F, 0])
def test_grouping_distinguishes_hashes_that_differ_only_in_low_bits(size, varying_bits):
    hashes = np.random.default_rng(2).integers(0, 2**64, size, np.uint64) & np.uint64(
        varying_bits
    )
    expected_arrays = np.unique(hashes, return_index=True, return_inverse=True)
    for actual, expected in zip(group_hashes(hashes), expected_arrays, strict=True):
        assert_array_equal(actual, expected)


@pytest.mark.parametrize("size", [0, CHUNK_LENGTH, 2 * CHUNK_LENGTH + 1])
def test_apply_in_chunks_matches_unchunked_result(size):
    assert_array_equal(
        apply_in_chunks(np.add, np.arange(size), np.arange(size)), 2 * np.arange(size)
    )

"""Binary encoding for the sorted hashes and integer values shuffled between text blocks and key-range buckets.

A *message* is one row holding all n-gram data exchanged by a block and a bucket at one depth. A task's messages
are slices of a few shared arrays, so encoding and decoding time scales with the number of keys, not messages.

Each of a message's `size` entries uses one byte per value in `small`; values that overflow go in `large`. A key's
low bytes are stored in `tails`, and its high bytes are delta-encoded against the previous key as an extra value.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import ArrayLike

from carelake.llm.arrays import lengths_to_offsets

MESSAGE_SCHEMA = "depth int, block int, bucket int, size int, tails binary, small binary, large binary"
_COLUMN_NAMES = [column.split()[0] for column in MESSAGE_SCHEMA.split(",")]
_KEY_SUFFIX_BYTES = 5
_KEY_SUFFIX_BITS = 8 * _KEY_SUFFIX_BYTES
_OVERFLOW_MARKER = 255


def encode_messages(
    depth: int, block: int, buckets: int, keys: np.ndarray, *values: np.ndarray
) -> pa.Table:
    """Encode sorted `keys` and their non-negative `values` as one message per non-empty bucket."""
    lower_bounds = (np.arange(buckets, dtype=np.uint64) << 32) // np.uint64(
        buckets
    ) << 32
    bucket_offsets = np.append(np.searchsorted(keys, lower_bounds), len(keys))
    nonempty_buckets = np.flatnonzero(np.diff(bucket_offsets))
    starts = bucket_offsets[nonempty_buckets]
    prefixes = (keys >> _KEY_SUFFIX_BITS).astype(np.int32)
    deltas = np.diff(prefixes, prepend=prefixes[:1])
    deltas[starts] = prefixes[starts]
    suffixes = keys.view(
        [("tail", f"V{_KEY_SUFFIX_BYTES}"), ("head", f"V{8 - _KEY_SUFFIX_BYTES}")]
    )["tail"].copy()
    offsets = np.append(starts, len(keys))
    return _build_message_table(
        (depth, block, nonempty_buckets),
        offsets,
        _to_binary_slices(suffixes, offsets),
        [deltas, *values],
    )


def encode_responses(requests: pa.Table, *values: np.ndarray) -> pa.Table:
    """Encode one response per request, replacing its entries with the non-negative `values` and omitting the keys."""
    routing_columns = [
        requests[name].to_numpy() for name in ("depth", "block", "bucket")
    ]
    return _build_message_table(
        routing_columns,
        lengths_to_offsets(requests["size"].to_numpy()),
        pa.repeat(b"", len(requests)),
        values,
    )


def filter_by_depth(messages: pa.Table, depth: int) -> pa.Table:
    """Return the messages at `depth`, sorted by bucket and block."""
    order = pc.sort_indices(messages, [("bucket", "ascending"), ("block", "ascending")])
    return messages.take(order.filter(pc.equal(messages["depth"].take(order), depth)))


def decode_messages(messages: pa.Table, num_columns: int) -> tuple[np.ndarray, ...]:
    """Decode the keys and the `num_columns` value arrays passed to `encode_messages`, in message order."""
    deltas, *values = decode_responses(messages, num_columns + 1)
    starts = lengths_to_offsets(messages["size"].to_numpy())[:-1]
    deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
    keys = np.cumsum(deltas, out=deltas).view(np.uint64)
    keys <<= _KEY_SUFFIX_BITS
    keys |= (
        np.ndarray(
            len(keys),
            "<u8",
            _concat_bytes(messages["tails"], padding=8),
            strides=_KEY_SUFFIX_BYTES,
        )
        & 2**_KEY_SUFFIX_BITS - 1
    )
    return keys, *values


def decode_responses(messages: pa.Table, num_columns: int) -> np.ndarray:
    """Decode the value arrays passed to `encode_responses`, in message order, with one matrix row per array."""
    byte_values = _concat_bytes(messages["small"])
    values = byte_values.reshape(-1, num_columns).T.astype(np.int64, order="C")
    entry_indices, column_indices = np.divmod(
        np.flatnonzero(byte_values == _OVERFLOW_MARKER), num_columns
    )
    values[column_indices, entry_indices] = _concat_bytes(messages["large"]).view(
        np.int64
    )
    return values


def _build_message_table(
    routing_columns: Sequence[ArrayLike],
    offsets: np.ndarray,
    suffixes: pa.Array,
    values: Sequence[np.ndarray],
) -> pa.Table:
    byte_values = np.empty((offsets[-1], len(values)), np.uint8)
    for i, column in enumerate(values):
        np.minimum(column, _OVERFLOW_MARKER, out=byte_values[:, i], casting="unsafe")
    entry_indices, column_indices = np.divmod(
        np.flatnonzero(byte_values == _OVERFLOW_MARKER), len(values)
    )
    overflow_values = np.choose(
        column_indices, [column[entry_indices].astype(np.int64) for column in values]
    )
    headers = [
        np.full(len(offsets) - 1, header, np.int32)
        for header in (*routing_columns, np.diff(offsets))
    ]
    payloads = [
        suffixes,
        _to_binary_slices(byte_values, offsets * len(values)),
        _to_binary_slices(overflow_values, np.searchsorted(entry_indices, offsets)),
    ]
    return pa.table(headers + payloads, _COLUMN_NAMES)


def _to_binary_slices(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return a binary array holding the raw bytes of `values` between consecutive offsets."""
    offsets_buffer = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(),
        len(offsets) - 1,
        [None, offsets_buffer, pa.py_buffer(values.view(np.uint8))],
    )


def _concat_bytes(column: pa.ChunkedArray, padding: int = 0) -> np.ndarray:
    """Concatenate the values of a binary column and append `padding` zero bytes."""
    parts = []
    for chunk in filter(len, column.cast(pa.large_binary()).chunks):
        _, offsets, data = chunk.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(chunk) + 1, 8 * chunk.offset)
        parts.append(np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]])
    return np.concatenate([*parts, np.zeros(padding, np.uint8)])

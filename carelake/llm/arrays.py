"""Small NumPy helpers for the work inside tasks."""

from collections.abc import Callable

import numpy as np
import pandas as pd
import zstandard

# A few arrays of so many numbers fit in a processor's cache.
CHUNK_LENGTH = 2**14


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit numbers one to one, with the finaliser of SplitMix64."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def apply_in_chunks(
    function: Callable[..., np.ndarray], *columns: np.ndarray
) -> np.ndarray:
    """A `function` that works element by element, applied in pieces so that its intermediate arrays stay small."""
    starts = range(0, max(len(columns[0]), 1), CHUNK_LENGTH)
    return np.concatenate(
        [
            function(*(column[at : at + CHUNK_LENGTH] for column in columns))
            for at in starts
        ]
    )


def lengths_to_offsets(lengths) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and lastly where they end."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def span_indices(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All indices of the given runs, one run after the other."""
    ends = np.cumsum(lengths)
    shifts = np.repeat(starts - ends + lengths, lengths)
    return shifts + np.arange(len(shifts))


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first index, and every index at which one of the columns changes its value."""
    changed = np.ones(len(columns[0]), dtype=bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(changed)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in order, and how often each occurs."""
    return np.unique(values, return_counts=True)


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct 64-bit hashes in order, the first place of each, and every hash's index among them.

    Sorting values is several times faster than sorting places, so each place stands in for its hash's low bits.
    """
    low_bits = np.uint64(2 ** len(hashes).bit_length() - 1)
    order = hashes & ~low_bits
    order |= np.arange(len(hashes), dtype=np.uint32)
    order.sort()
    order &= low_bits
    order = order.view(np.int64)
    ordered = hashes[order]
    # Hashes that differ in their low bits alone may still be out of order.
    tied = np.unique(ordered[1:][ordered[1:] < ordered[:-1]] & ~low_bits)
    starts = np.searchsorted(ordered, tied)
    unsorted = span_indices(
        starts, np.searchsorted(ordered, tied | low_bits, "right") - starts
    )
    mended = unsorted[np.argsort(ordered[unsorted], kind="stable")]
    order[unsorted], ordered[unsorted] = order[mended], ordered[mended]

    is_new = np.zeros(len(hashes), bool)
    is_new[1:] = ordered[1:] != ordered[:-1]
    indices = np.empty(len(hashes), np.int32)
    indices[order] = np.cumsum(is_new, dtype=np.int32)
    is_new[:1] = True
    firsts = np.flatnonzero(is_new)
    return ordered[firsts], order[firsts], indices


def locate(distinct: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The index of each value in `distinct`, or -1."""
    return pd.Index(distinct).get_indexer(values)


def pack(*columns: np.ndarray) -> bytes:
    """Compress equally long columns of non-negative integers.

    Bytes of equal significance are stored together, so unused high bytes and the leading bytes of sorted
    hashes take next to no room.
    """
    numbers = np.stack([column.astype("<u8") for column in columns])
    return zstandard.compress(numbers.view(np.uint8).reshape(-1, 8).T.ravel(), 1)


def unpack(payload: bytes, columns: int) -> np.ndarray:
    """The columns given to `pack`, as the rows of an unsigned matrix."""
    planes = np.frombuffer(zstandard.decompress(payload), np.uint8).reshape(8, -1)
    return np.stack(planes, axis=1).view("<u8").reshape(columns, -1)

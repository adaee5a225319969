"""Convert Arrow text columns to arrays of hashed words and character n-grams. Nulls are treated as empty."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from carelake.llm.arrays import count_values, mix64, lengths_to_offsets, run_starts

# Small enough for the arrays derived from one slice of text to fit in the CPU cache.
SLICE_BYTES = 2**18
# Words up to this size use vectorized hashing; the few longer ones are hashed individually.
LONG_WORD_BYTES = 48
SPACE = ord(" ")

Texts = pa.Array | pa.ChunkedArray


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about `SLICE_BYTES` in their `text` column."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        boundaries = [
            *run_starts(lengths_to_offsets(sizes)[:-1] // SLICE_BYTES),
            len(batch),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            yield batch.slice(start, stop - start)


def slice_column(texts: pa.Array) -> Iterator[pa.Array]:
    """Apply `slice_batches` to a single column."""
    return (
        batch["text"] for batch in slice_batches([pa.record_batch([texts], ["text"])])
    )


def _fill_nulls(texts: Texts) -> pa.LargeStringArray:
    filled = texts.cast(pa.large_string()).fill_null("")
    return filled.combine_chunks() if isinstance(filled, pa.ChunkedArray) else filled


def _utf8_buffers(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the data and offset buffers of a newly computed (unsliced) string column."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def lower_case(texts: Texts) -> pa.LargeStringArray:
    """Lowercase each text. Invalid UTF-8 bytes, which Spark passes through unchecked, are replaced with U+FFFD."""
    filled = _fill_nulls(texts)
    try:
        filled.validate(full=True)
    except pa.ArrowInvalid:
        repaired = [
            raw.decode(errors="replace")
            for raw in filled.cast(pa.large_binary()).to_pylist()
        ]
        filled = pa.array(repaired, pa.large_string())
    return pc.utf8_lower(filled)


def normalize_text(texts: Texts, digits: bool = True) -> pa.LargeStringArray:
    """Lowercase each text and keep only runs of letters (and optionally digits), separated by single spaces."""
    non_ascii_symbol_pattern = (
        r"[^\x00-\x7F\pL\pM\pN]" if digits else r"[^\x00-\x7F\pL\pM]"
    )
    lowered = pc.replace_substring_regex(
        lower_case(texts), non_ascii_symbol_pattern, " "
    )
    is_word_char = str.isalnum if digits else str.isalpha
    translation_table = bytes(
        code if code > 127 or is_word_char(chr(code)) else SPACE for code in range(256)
    )

    # A regex would match at every word, so handle ASCII symbols and repeated spaces at the byte level.
    data, offsets = _utf8_buffers(lowered)
    data = np.frombuffer(data.tobytes().translate(translation_table), np.uint8)
    is_extra_space = data == SPACE
    is_extra_space[1:] &= data[:-1] == SPACE
    offsets = offsets - np.searchsorted(np.flatnonzero(is_extra_space), offsets)
    collapsed = pa.LargeStringArray.from_buffers(
        len(lowered), pa.py_buffer(offsets), pa.py_buffer(data[~is_extra_space])
    )
    return pc.ascii_trim(collapsed, " ")


def hash_words(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return a 64-bit hash of every word and each text's word count."""
    padding, separator = (pa.scalar(text, pa.large_string()) for text in (" " * 8, ""))
    data, offsets = _utf8_buffers(
        pc.binary_join_element_wise(_fill_nulls(texts), padding, separator)
    )
    boundaries = np.flatnonzero(
        np.diff((data != SPACE) & ((data < 0x09) | (data > 0x0D)), prepend=False)
    )
    starts = boundaries[::2]
    sizes = boundaries[1::2] - boundaries[::2]
    uint64_windows = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=1)

    def update_hashes(
        hashes: np.ndarray, positions: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        """Mix up to eight more bytes of each word into its hash."""
        return mix64(
            hashes
            + (
                uint64_windows[positions]
                << (64 - 8 * np.minimum(remaining_bytes, 8)).view(np.uint64)
            )
        )

    hashes = update_hashes(
        sizes.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15), starts, sizes
    )
    pending = np.flatnonzero(sizes > 8)
    for byte_offset in range(8, LONG_WORD_BYTES, 8):
        hashes[pending] = update_hashes(
            hashes[pending], starts[pending] + byte_offset, sizes[pending] - byte_offset
        )
        pending = pending[sizes[pending] > byte_offset + 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + sizes[index]]
        )
    return hashes, np.diff(np.searchsorted(starts, offsets))


def term_frequencies(
    terms: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Build an inverted index from the texts' concatenated `terms` and their `lengths`.

    Returns the sorted vocabulary and each term's document frequency, followed by the postings in term order as
    text indices and term frequencies.
    """
    vocabulary, codes = np.unique(terms, return_inverse=True)
    postings, frequencies = count_values(
        codes << 32 | np.repeat(np.arange(len(lengths)), lengths)
    )
    return vocabulary, np.bincount(postings >> 32), postings & 0xFFFFFFFF, frequencies


def character_ngrams(
    normalized_texts: pa.Array, sizes: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and `bits`-bit hash of every character n-gram of the given sizes.

    Each text is padded with spaces so that its first and last words are treated like the others.
    """
    padded = [f" {text} " if text else "" for text in normalized_texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
    row_indices = np.repeat(
        np.arange(len(padded), dtype=np.int32), [len(text) for text in padded]
    )
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    rows, features = [], []
    for size in range(1, max(sizes) + 1):
        hashes = (hashes[:-1] + code_points[size - 1 :]) * np.uint32(0x9E3779B1)
        if size in sizes:
            is_same_row = row_indices[: len(hashes)] == row_indices[size - 1 :]
            rows.append(row_indices[size - 1 :][is_same_row])
            features.append(hashes[is_same_row] >> (32 - bits))
    return np.concatenate(rows, dtype=np.int64), np.concatenate(
        features, dtype=np.int64
    )

"""TF-IDF vectors of word shingles, and their LSH band keys via improved consistent weighted sampling (Ioffe, 2010)."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.llm.arrays import (
    count_values,
    mix64,
    lengths_to_offsets,
    run_starts,
    span_indices,
)
from carelake.llm.blocks import Blocks
from carelake.llm.text import hash_words, lower_case, term_frequencies

SKETCH_SCHEMA = "node string, shared double, length int, bands array<long>, shingles binary, weights binary"
# Shingles per sampling chunk, sized so that the chunk's arrays stay in the CPU cache.
SAMPLING_SHINGLES = 2**14


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity s shares no band with probability (1 - s^rows_per_band)^bands: by default three in
    100,000 at the threshold, and one in ten billion at 0.9.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 26
    rows_per_band: int = 5
    seed: int = 0

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError(
                "The threshold must be above 0 and at most 1, and all sizes positive."
            )

    def reached(self, intersection: np.ndarray, union: np.ndarray) -> np.ndarray:
        """Return whether `intersection / union` meets the threshold, with a tolerance for float32 weights."""
        return intersection >= (self.threshold - 1e-7) * union


def sketch_texts(texts: Blocks, text_count: int, config: SimilarityConfig) -> DataFrame:
    """Build `SKETCH_SCHEMA` rows for distinct texts, given as `text` with a hex id in `node`.

    A shingle's weight is (1 + ln tf) * (1 + ln((1 + text_count) / (1 + df))), where shingles flagged by
    `_find_edited_shingles` use their text's median df. Shingles unique to one text can't be in any intersection,
    so they are merged into one shingle of the same total weight, which leaves all similarities unchanged.
    `shared` is the fraction of the weight in the remaining shingles. It is an upper bound on the text's similarity
    to any other text, so texts for which it is below the threshold get no sketch.
    """

    def count_document_frequencies(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return term_frequencies(*_hash_shingles(block, config.shingle_words))[:2]

    def sketch_block(block: pa.Table, global_doc_freqs: np.ndarray) -> pa.Table:
        shingle_hashes, counts = _hash_shingles(block, config.shingle_words)
        vocabulary, codes = np.unique(shingle_hashes, return_inverse=True)
        occurrences = codes << 32 | np.repeat(np.arange(len(block)), counts)
        postings, term_freqs = count_values(occurrences)
        terms = postings >> 32
        row_indices = postings & 0xFFFFFFFF
        doc_freqs = global_doc_freqs[terms]
        is_shared = doc_freqs > 1
        edit_positions, medians = _find_edited_shingles(
            global_doc_freqs[codes], counts, 2 * config.shingle_words
        )
        doc_freqs[np.searchsorted(postings, occurrences[edit_positions])] = medians
        weights = (1 + np.log(term_freqs)) * (
            1 + np.log((1 + text_count) / (1 + doc_freqs))
        )
        shared_weight, unique_weight = (
            np.bincount(row_indices[mask], weights[mask], len(block))
            for mask in (is_shared, ~is_shared)
        )
        is_candidate = (shared_weight > 0) & config.reached(
            shared_weight, shared_weight + unique_weight
        )

        candidates = np.flatnonzero(is_candidate)
        posting_mask = is_shared & is_candidate[row_indices]
        nodes = block["node"].take(candidates)
        merged_shingles = np.array(
            [int(node[:16], 16) for node in nodes.to_pylist()], np.uint64
        )
        order = np.argsort(
            np.concatenate([row_indices[posting_mask], candidates]), kind="stable"
        )
        shingles = np.concatenate([vocabulary[terms[posting_mask]], merged_shingles])[
            order
        ]
        weights = np.concatenate(
            [weights[posting_mask], np.maximum(unique_weight[candidates], 1e-12)]
        )[order].astype(np.float32)
        lengths = (
            np.bincount(row_indices[posting_mask], minlength=len(block))[candidates] + 1
        )
        offsets = lengths_to_offsets(lengths)
        return pa.table(
            {
                "node": nodes,
                "shared": pa.array(
                    shared_weight[candidates]
                    / (shared_weight + unique_weight)[candidates],
                    pa.float64(),
                ),
                "length": lengths.astype(np.int32),
                "bands": pa.array(
                    list(band_keys(shingles, weights, lengths, config)),
                    pa.list_(pa.int64()),
                ),
                "shingles": pa.array(
                    [shingles[a:b].tobytes() for a, b in zip(offsets, offsets[1:])],
                    pa.binary(),
                ),
                "weights": pa.array(
                    [weights[a:b].tobytes() for a, b in zip(offsets, offsets[1:])],
                    pa.binary(),
                ),
            }
        )

    return texts.with_totals(
        texts.tally(count_document_frequencies).answered(), sketch_block, SKETCH_SCHEMA
    )


def _hash_shingles(block: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased `size`-word shingles and the count per text. A shorter text is one shingle."""
    words, lengths = hash_words(lower_case(block["text"]))
    padded_starts = lengths_to_offsets(lengths + size)
    padded = np.zeros(padded_starts[-1] + size, np.uint64)
    padded[span_indices(padded_starts[:-1], lengths)] = words
    hashes = np.zeros(padded_starts[-1], np.uint64)
    for shift in range(size):
        hashes *= np.uint64(0x9E3779B97F4A7C15)
        hashes += padded[shift : shift + len(hashes)]
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    return mix64(hashes[span_indices(padded_starts[:-1], counts)]), counts


def _find_edited_shingles(
    doc_freqs: np.ndarray, counts: np.ndarray, max_edit_shingles: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions of shingles introduced by edits and their texts' median df. `doc_freqs` is in text order.

    The more duplicates a text has, the lower its shingle weights, while an edit stays rare. At its own weight, an
    edit would separate a near duplicate from a large cluster but not from a small one. So in each run of shingles
    with at most half the text's median df, the first `max_edit_shingles` are treated as an edit. The rest of the
    run is treated as original content.
    """
    row_indices = np.repeat(np.arange(len(counts)), counts)
    sorted_keys = np.sort(row_indices << 32 | np.minimum(doc_freqs, 0xFFFFFFFF))
    medians = (
        sorted_keys[(lengths_to_offsets(counts)[:-1] + counts // 2)[row_indices]]
        & 0xFFFFFFFF
    )
    rare_positions = np.flatnonzero(2 * doc_freqs <= medians)
    starts = run_starts(
        row_indices[rare_positions], rare_positions - np.arange(len(rare_positions))
    )
    edit_positions = span_indices(
        rare_positions[starts],
        np.minimum(np.diff(starts, append=len(rare_positions)), max_edit_shingles),
    )
    return edit_positions, medians[edit_positions]


def band_keys(
    shingles: np.ndarray,
    weights: np.ndarray,
    lengths: np.ndarray,
    config: SimilarityConfig,
) -> np.ndarray:
    """Return a row of LSH band keys per non-empty weighted set. The sets are concatenated, with sizes in `lengths`."""
    num_samples = config.bands * config.rows_per_band
    seeds = np.random.SeedSequence(config.seed).generate_state(num_samples, np.uint64)
    keys = np.tile(seeds[: config.bands], (len(lengths), 1))
    offsets = lengths_to_offsets(lengths)
    boundaries = [*run_starts(offsets[:-1] // SAMPLING_SHINGLES), len(lengths)]
    for start, stop in zip(boundaries, boundaries[1:]):
        chunk = slice(offsets[start], offsets[stop])
        log_weights, set_starts = (
            np.log(weights[chunk]),
            offsets[start:stop] - offsets[start],
        )
        samples = np.column_stack(
            [
                _sample_minhash(shingles[chunk], log_weights, set_starts, seed)
                for seed in seeds
            ]
        )
        for band_row in np.split(samples, config.rows_per_band, axis=1):
            keys[start:stop] = mix64(keys[start:stop] + band_row)
    return keys.view(np.int64)


def _sample_minhash(
    shingles: np.ndarray,
    log_weights: np.ndarray,
    set_starts: np.ndarray,
    seed: np.uint64,
) -> np.ndarray:
    """Draw one MinHash sample per set. Two sets collide with probability equal to their weighted Jaccard similarity."""
    hashes = mix64(shingles ^ seed)
    lanes = [
        *hashes.view(np.uint16).reshape(-1, 4).T,
        (hashes * np.uint64(0x9E3779B97F4A7C15)).view(np.uint16)[3::4],
    ]
    u1, u2, u3, u4, beta = ((lane.astype(np.float32) + 0.5) / 65536 for lane in lanes)
    r, c = -np.log(u1 * u2), -np.log(u3 * u4)
    t = np.floor(log_weights / r + beta)
    log_a = np.log(c) - r * (t - beta + 1)
    min_log_a = np.repeat(
        np.minimum.reduceat(log_a, set_starts), np.diff(set_starts, append=len(log_a))
    )
    min_indices = np.flatnonzero(log_a == min_log_a)
    min_indices = min_indices[np.searchsorted(min_indices, set_starts)]
    return hashes[min_indices] + t[min_indices].astype(np.int64).view(np.uint64)

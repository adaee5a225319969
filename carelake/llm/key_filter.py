"""A size-bounded broadcast bitmap that tasks use to prefilter hashed keys."""

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame

from carelake.llm.arrays import apply_in_chunks
from carelake.operators.grouping import aggregate

# Caps the bitmap at 16 MB of 64-bit words.
MAX_WORDS = 2**21


@dataclass(frozen=True)
class KeyFilter:
    """Single-hash Bloom filter: no false negatives, and a false positive rate equal to the fraction of bits set."""

    words: Broadcast

    @classmethod
    def of(cls, keys_df: DataFrame, num_bits: float) -> "KeyFilter":
        """Build a filter of roughly `num_bits` from a single column of 64-bit hashes. Only the bitmap is collected."""
        num_words = min(2 ** int(num_bits // 64).bit_length(), MAX_WORDS)
        word_expr = f"int(shiftright(key, 6) & {num_words - 1}) AS word"
        masks = aggregate(
            keys_df.toDF("key"),
            [word_expr],
            bits="bit_or(shiftleft(1L, int(key & 63)))",
        ).toArrow()
        words = np.zeros(num_words, np.int64)
        words[masks["word"].to_numpy()] = masks["bits"].to_numpy()
        return cls(keys_df.sparkSession.sparkContext.broadcast(words))

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that the filter might contain."""
        words = self.words.value
        keys = keys.view(np.int64)
        return apply_in_chunks(
            lambda chunk: (
                words[chunk >> 6 & len(words) - 1] >> (chunk & 63) & 1
            ).astype(bool),
            keys,
        )

"""Benchmark decontamination using approximate substring matching.

An item that allows k edits is split into k + 1 pieces, so any match must contain at least one piece exactly.
Documents are scanned for all pieces at once, and each candidate is verified with Myers' bit-parallel edit distance.
A short item allows no edits, so it is a single piece, and its matches must start and end at word boundaries.
"""

import unicodedata
from collections import defaultdict
from collections.abc import Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import collect_in_batches, store, unwrap_row, wrap_row
from carelake.llm.text import slice_column, normalize_text

MATCHES_TYPE = "array<struct<item_id: long, distance: int>>"
_ARROW_MATCHES_TYPE = pa.list_(
    pa.struct([("item_id", pa.int64()), ("distance", pa.int32())])
)
# Unicode name prefixes for scripts that put no space between words, or between a word and its particles.
_UNSPACED_SCRIPTS = (
    "CJK ",
    "IDEOGRAPHIC ",
    "HIRAGANA ",
    "KATAKANA",
    "HALFWIDTH KATAKANA",
    "BOPOMOFO ",
    "HANGUL ",
    "YI ",
    "THAI ",
    "LAO ",
    "KHMER ",
    "MYANMAR ",
    "TIBETAN ",
    "TAI ",
    "NEW TAI ",
    "JAVANESE ",
    "BALINESE ",
)


def flag_contamination(
    documents: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Add a `contaminated` flag and `matches`, the `item_id` and minimum edit `distance` of each item found.

    `documents` requires a `text` column; `benchmark` requires an integer `item_id` and `text`. Case, punctuation
    and spacing are ignored on both sides. The options are:

    - `error_rate`: edits allowed per character of an item, with the total rounded down. Defaults to 0.1.
    - `min_chars`: shorter items must match exactly and as whole words. Defaults to 20. In scripts without
      spaces, such as Chinese, any position is a word boundary. An item that is a common word flags every
      document containing it.
    - `batch_bytes`: maximum size of each broadcast batch of the benchmark. A task needs about 60x this much
      memory, and a larger benchmark takes more passes. Defaults to 4 MiB.

    Null and empty texts match nothing, and texts are never truncated. Matches are sorted and deduplicated, and
    `item_id` may be null. Duplicate documents are preserved. Existing `contaminated` and `matches` columns are
    replaced. If the benchmark is empty, no rows are flagged.
    """
    matches_df = _with_matches(documents, benchmark, **options)
    return unwrap_row(
        matches_df.withColumn("contaminated", F.size("matches") > 0),
        ["contaminated", "matches"],
    )


def decontaminate(documents: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows that `flag_contamination` would flag with the same arguments, without adding columns."""
    return unwrap_row(
        _with_matches(documents, benchmark, **options).filter("size(matches) = 0")
    )


def _with_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    error_rate: float = 0.1,
    min_chars: int = 20,
    batch_bytes: int = 4 * 2**20,
) -> DataFrame:
    if not 0 <= error_rate < 1 or min_chars < 1:
        raise ValueError(
            "The error rate must be from 0 to below 1, and min_chars positive."
        )
    normalize_udf = F.arrow_udf(
        lambda texts: normalize_text(texts).cast(pa.string()), "string"
    )
    items_df = (
        benchmark.select(
            F.col("item_id").cast("long"), normalize_udf("text").alias("text")
        )
        .filter(F.length("text") > 0)
        .withColumn("text", F.col("text").cast("binary"))
    )
    df = wrap_row(documents, matches=F.array().cast(MATCHES_TYPE))
    for batch_idx, batch in enumerate(
        collect_in_batches(items_df, "text", batch_bytes)
    ):
        broadcast_items = documents.sparkSession.sparkContext.broadcast(
            [(row.item_id, row.text.decode()) for row in batch]
        )
        matches = _find_matches(
            F.col("row.text"), broadcast_items, error_rate, min_chars
        )
        df = (store(df) if batch_idx else df).withColumn(
            "matches", F.sort_array(F.array_union("matches", matches))
        )
    return df


def _find_matches(
    text: Column, items: Broadcast, error_rate: float, min_chars: int
) -> Column:
    @F.arrow_udf(MATCHES_TYPE)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = _PieceMatcher(items.value, error_rate, min_chars)
        for texts in batches:
            matches = [
                matcher.find(text)
                for chunk in slice_column(texts)
                for text in normalize_text(chunk).to_pylist()
            ]
            yield pa.array(matches, _ARROW_MATCHES_TYPE)

    return search(text)


class _PieceMatcher:
    """An Aho-Corasick automaton over the pieces of normalised benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], error_rate: float, min_chars: int
    ):
        self.min_chars = min_chars
        self.items = [
            (
                item_id,
                text,
                int(len(text) * error_rate + 1e-9) + 1 if len(text) >= min_chars else 1,
            )
            for item_id, text in items
        ]
        postings_by_piece = defaultdict(list)
        for item_idx, (_, text, num_pieces) in enumerate(self.items):
            for piece_idx in range(num_pieces):
                start = piece_idx * len(text) // num_pieces
                stop = (piece_idx + 1) * len(text) // num_pieces
                postings_by_piece[text[start:stop]].append((item_idx, piece_idx, stop))
        self.automaton = ahocorasick.Automaton()
        for piece_text, postings in postings_by_piece.items():
            self.automaton.add_word(piece_text, postings)
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int | None, int]]:
        """Return the ID and minimum edit distance of every item that matches within its edit limit."""
        min_distances, visited = {}, set()
        for end_idx, postings in self.automaton.iter(text) if self.items else ():
            for item_idx, piece_idx, stop in postings:
                if min_distances.get(item_idx) != 0:
                    distance = self._verify(
                        text, item_idx, piece_idx, end_idx + 1 - stop, visited
                    )
                    if distance is not None:
                        min_distances[item_idx] = min(
                            distance, min_distances.get(item_idx, distance)
                        )
        return [
            (self.items[item_idx][0], distance)
            for item_idx, distance in min_distances.items()
        ]

    def _verify(
        self, text: str, item_idx: int, piece_idx: int, offset: int, visited: set
    ) -> int | None:
        """Return the edit distance of the item aligned at `offset`, or `None` if over the limit or already checked.

        Hierarchical verification expands the hit to spans of 2, 4, 8, ... pieces (Navarro and Baeza-Yates, 1999).
        If a span has fewer edits than pieces, so does one of its halves. A true match therefore has a hit that
        passes every level, while false positives fail within the first few characters.
        """
        _, item, num_pieces = self.items[item_idx]
        if len(item) < self.min_chars:
            return (
                0
                if _is_word_boundary(text, offset)
                and _is_word_boundary(text, offset + len(item))
                else None
            )
        if not _paired_piece_may_match(text, item, num_pieces, piece_idx, offset):
            return None
        if offset >= 0 and text.startswith(item, offset):
            return 0
        distance, width = None, 1
        while width < num_pieces:
            width *= 2
            first_piece = piece_idx - piece_idx % width
            span_pieces = min(width, num_pieces - first_piece)
            if (item_idx, offset, first_piece, width) in visited:
                return None
            visited.add((item_idx, offset, first_piece, width))
            start = first_piece * len(item) // num_pieces
            stop = (first_piece + span_pieces) * len(item) // num_pieces
            window = text[
                max(offset + start - span_pieces + 1, 0) : offset
                + stop
                + span_pieces
                - 1
            ]
            distance = substring_edit_distance(item[start:stop], window)
            if distance >= span_pieces:
                return None
        return distance


def _is_word_boundary(text: str, position: int) -> bool:
    """Check whether a word can start or end immediately before `position` in normalised text."""
    if position in (0, len(text)):
        return True
    adjacent = text[position - 1 : position + 1]
    return " " in adjacent or any(
        unicodedata.name(char, "").startswith(_UNSPACED_SCRIPTS) for char in adjacent
    )


def _paired_piece_may_match(
    text: str, item: str, num_pieces: int, piece_idx: int, offset: int
) -> bool:
    """Check whether a hit's sibling piece could match within one edit, which requires one half to match exactly.

    This prefilter rejects nearly all false positives at a fraction of the cost of computing the edit distance.
    An unpaired last piece is its own sibling.
    """
    sibling_idx = min(piece_idx ^ 1, num_pieces - 1)
    start = sibling_idx * len(item) // num_pieces
    stop = (sibling_idx + 1) * len(item) // num_pieces
    middle = (start + stop) // 2
    window = text[max(offset + start - 1, 0) : offset + stop + 1]
    return item[start:middle] in window or item[middle:stop] in window


def substring_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum edit distance between a non-empty `pattern` and any substring of `text` (Myers, 1999).

    The bit vectors `vp` and `vn` mark the +1 and -1 vertical deltas in a column of the edit distance matrix;
    `hp` and `hn` mark the horizontal deltas.
    """
    char_masks, bit = {}, 1
    for char in pattern:
        char_masks[char] = char_masks.get(char, 0) | bit
        bit <<= 1
    full_mask, high_bit = bit - 1, bit >> 1
    vp, vn = full_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        match_mask = char_masks.get(char, 0) | vn
        diagonal_zero = ((match_mask & vp) + vp) ^ vp | match_mask
        hp = vn | ~(diagonal_zero | vp)
        hn = vp & diagonal_zero
        if hp & high_bit:
            distance += 1
        elif hn & high_bit:
            distance -= 1
            if distance < min_distance:
                min_distance = distance
        hp <<= 1
        vp = (hn << 1 | ~(diagonal_zero | hp)) & full_mask
        vn = hp & diagonal_zero & full_mask
    return min_distance

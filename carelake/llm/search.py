"""Exact BM25 top-k search over a sharded inverted index, using windowed block-max MaxScore.

Terms are lowercased alphanumeric tokens, identified by 64-bit hashes. Every shard stores the corpus-wide
document count, mean length and document frequencies, so scores are exactly comparable across shards.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from carelake.llm.arrays import (
    count_values,
    locate,
    lengths_to_offsets,
    pack,
    span_indices,
    unpack,
)
from carelake.llm.blocks import Blocks, total_text_bytes
from carelake.llm.frames import collect_in_batches, store
from carelake.llm.text import (
    normalize_text,
    hash_words,
    slice_batches,
    term_frequencies,
)
from carelake.operators.joins import union_all

SHARD_SCHEMA = "shard int, documents long, words long, doc_ids binary, lengths binary, lists binary, postings binary"
HIT_SCHEMA = "query int, query_id long, doc_id long, points double"
# Reserved keys, aggregated alongside the terms to get the corpus document and word counts.
CORPUS_STATS_KEYS = np.array([0, 1], np.uint64)
# Term scores are scaled and rounded to integers, so sums and bounds are exact in any order.
SCORE_SCALE = 2**30
BLOCK_DOCUMENTS = 16
# A posting list covering at least this fraction of a shard's documents is long: it gets block maxima and can be skipped.
LONG_LIST_SHARE = 1 / 8
# Each document window and each wave of shards is this many times the size of all previous ones combined.
WAVE_GROWTH_FACTOR = 7


@dataclass(frozen=True)
class SearchIndex:
    """Materialized index shards in `SHARD_SCHEMA`, with shard ids less than `count`."""

    shards: DataFrame
    count: int


def build_index(documents: DataFrame) -> SearchIndex:
    """Build an inverted index over the full `text` of each document, identified by its integer `doc_id`.

    Rows with a null id are dropped because hits could not identify them. Null text is treated as empty: it counts as
    a document but matches nothing. Duplicate rows are indexed as separate documents. Other columns are ignored.
    """

    def count_keys(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        word_hashes, lengths = hash_words(normalize_text(block["text"]))
        terms, doc_freqs, _, _ = term_frequencies(word_hashes, lengths)
        return np.concatenate([CORPUS_STATS_KEYS, terms]), np.concatenate(
            [[len(lengths), len(word_hashes)], doc_freqs]
        )

    def build_shard(block: pa.Table, totals: np.ndarray) -> pa.Table:
        word_hashes, lengths = hash_words(normalize_text(block["text"]))
        # Documents of similar length have similar term scores, which keeps block maxima tight. Long documents
        # match the most terms, so they go first to raise the threshold early.
        order = np.lexsort((block["doc_id"].to_numpy(), -lengths))
        word_hashes = word_hashes[
            span_indices(lengths_to_offsets(lengths)[order], lengths[order])
        ]
        terms, doc_freqs, doc_indices, term_freqs = term_frequencies(
            word_hashes, lengths[order]
        )
        return pa.table(
            {
                "shard": block["block"][:1],
                "documents": totals[:1],
                "words": totals[1:2],
                "doc_ids": [block["doc_id"].to_numpy()[order].tobytes()],
                "lengths": [lengths[order].tobytes()],
                "lists": [pack(terms, doc_freqs, totals[2:])],
                "postings": [pack(doc_indices, term_freqs)],
            }
        )

    texts_df = documents.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    blocks = Blocks.deal(texts_df, total_text_bytes(texts_df), "doc_id", "text")
    return SearchIndex(
        store(
            blocks.with_totals(
                blocks.tally(count_keys).answered(), build_shard, SHARD_SCHEMA
            )
        ),
        blocks.count,
    )


def search(
    index: SearchIndex,
    queries: DataFrame,
    k: int = 10,
    k1: float = 1.2,
    b: float = 0.75,
    batch_bytes: int = 2**24,
) -> DataFrame:
    """Return the top `k` documents for each query's `text` as `query_id`, 1-based `rank`, `doc_id` and `score`.

    A score is the sum over the query's distinct terms of
    ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * length / mean length)).

    Ties are broken by lowest id. A hit must share a term with the query, so a null query, empty query or empty
    index returns no hits. Every query row is processed, even if its id is null or duplicated. Queries are
    broadcast in batches of at most `batch_bytes`, and the index is read once per batch.
    """
    if k < 1 or k1 < 0 or not 0 <= b <= 1:
        raise ValueError("k must be positive, k1 not negative, and b from 0 to 1.")
    tokenized_df = queries.select(F.col("query_id").cast("long"), "text").mapInArrow(
        _tokenize_queries, "query_id long, terms binary"
    )
    batch_results = [
        _search_batch(index, batch, k, k1, b)
        for batch in collect_in_batches(tokenized_df, "terms", batch_bytes)
    ]
    return union_all(*batch_results).selectExpr(
        "query_id", "rank", "doc_id", f"points / {SCORE_SCALE} AS score"
    )


def _tokenize_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        word_hashes, lengths = hash_words(normalize_text(batch["text"]))
        terms = [
            count_values(query)[0].tobytes()
            for query in np.split(word_hashes, np.cumsum(lengths)[:-1])
        ]
        yield pa.record_batch(
            [batch["query_id"], pa.array(terms, pa.binary())], ["query_id", "terms"]
        )


def _search_batch(
    index: SearchIndex, queries: list[Row], k: int, k1: float, b: float
) -> DataFrame:
    """Search the shards in waves of increasing size, pruning with each query's current k-th best hit as the cutoff."""
    sc = index.shards.sparkSession.sparkContext
    broadcast_queries = sc.broadcast([tuple(query) for query in queries])
    rank_window = Window.partitionBy("query").orderBy(F.desc("points"), "doc_id")
    top_hits, cutoffs, start = [], {}, 0
    while True:
        stop = max(sc.defaultParallelism, start * (1 + WAVE_GROWTH_FACTOR))
        wave_df = index.shards.filter(F.col("shard").between(start, stop - 1))
        hits_df = wave_df.mapInArrow(
            _make_shard_searcher(broadcast_queries, cutoffs, k, k1, b), HIT_SCHEMA
        )
        ranked_df = union_all(hits_df, *top_hits).withColumn(
            "rank", F.row_number().over(rank_window)
        )
        top_hits = [store(ranked_df.filter(f"rank <= {k}"), len(queries) * k)]
        if stop >= index.count:
            broadcast_queries.destroy()
            return top_hits[0]
        cutoffs = {
            row.query: (row.points, row.doc_id)
            for row in top_hits[0].filter(f"rank = {k}").collect()
        }
        start = stop


def _make_shard_searcher(
    queries: Broadcast,
    cutoffs: dict[int, tuple[float, int]],
    k: int,
    k1: float,
    b: float,
):
    def search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (
            row
            for batch in batches
            for row in batch.to_pylist()
            if row["words"] and queries.value
        ):
            query_ids, terms = zip(*queries.value)
            shard = _Shard(row, k1, b)
            hits = [
                shard.top(list_indices, k, cutoffs.get(i))
                for i, list_indices in enumerate(shard.lists_of(terms))
            ]
            query_indices = np.repeat(
                np.arange(len(hits), dtype=np.int32),
                [len(scores) for _, scores in hits],
            )
            columns = [
                query_indices,
                pa.array(query_ids, pa.int64()).take(query_indices),
                *map(np.concatenate, zip(*hits)),
            ]
            yield pa.record_batch(columns, ["query", "query_id", "doc_id", "points"])

    return search_shards


class _Shard:
    """One shard's posting lists and their scaled scores (`points`). Long lists are also stored densely by document."""

    def __init__(self, row: dict, k1: float, b: float):
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        term_stats = unpack(row["lists"], 3)
        self.terms, (self.sizes, doc_freqs) = term_stats[0], term_stats[1:].view(
            np.int64
        )
        self.starts = lengths_to_offsets(self.sizes)
        self.documents, term_freqs = unpack(row["postings"], 2).view(np.int64)

        idf = np.log1p((row["documents"] - doc_freqs + 0.5) / (doc_freqs + 0.5))
        length_norm = k1 * (
            1
            - b
            + b
            * np.frombuffer(row["lengths"], np.int64)
            * row["documents"]
            / row["words"]
        )
        scores = (
            np.repeat(idf, self.sizes)
            * term_freqs
            * (k1 + 1)
            / (term_freqs + length_norm[self.documents])
        )
        self.points = np.maximum(np.rint(scores * SCORE_SCALE), 1)

        long_lists = np.flatnonzero(self.sizes >= LONG_LIST_SHARE * len(self.doc_ids))
        long_lists = long_lists[np.argsort(-self.sizes[long_lists], kind="stable")]
        self.long_rank = np.full(len(self.terms), -1)
        self.long_rank[long_lists] = np.arange(len(long_lists))
        self.blocks = -(-len(self.doc_ids) // BLOCK_DOCUMENTS)
        self.long_points = np.zeros((len(long_lists), self.blocks * BLOCK_DOCUMENTS))
        posting_indices = span_indices(self.starts[long_lists], self.sizes[long_lists])
        ranks = np.repeat(np.arange(len(long_lists)), self.sizes[long_lists])
        self.long_points[ranks, self.documents[posting_indices]] = self.points[
            posting_indices
        ]
        self.block_max = self.long_points.reshape(
            len(long_lists), self.blocks, BLOCK_DOCUMENTS
        ).max(axis=2)
        self.list_max = self.block_max.max(axis=1)

    def lists_of(self, queries: tuple[bytes, ...]) -> Iterator[np.ndarray]:
        """Yield each query's posting list indices, omitting terms that are not in this shard."""
        term_indices = locate(self.terms, np.frombuffer(b"".join(queries), np.uint64))
        for list_indices in np.split(
            term_indices,
            lengths_to_offsets([len(terms) // 8 for terms in queries])[1:-1],
        ):
            yield list_indices[list_indices >= 0]

    def top(
        self, list_indices: np.ndarray, k: int, cutoff: tuple[float, int] | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scaled scores of the top `k` documents that outrank `cutoff`, a (score, id) pair.

        Documents are scored one window at a time with vectorized operations, raising the threshold between
        windows. Short posting lists are cheaper to read than to skip, so they are always read.
        """
        ranks = self.long_rank[list_indices]
        long_ranks = np.sort(ranks[ranks >= 0])
        short_lists = list_indices[ranks < 0]
        posting_indices = span_indices(
            self.starts[short_lists], self.sizes[short_lists]
        )
        short_list_scores = np.bincount(
            self.documents[posting_indices],
            self.points[posting_indices],
            self.blocks * BLOCK_DOCUMENTS,
        )

        threshold, cutoff_id = cutoff or (1.0, np.inf)
        top_ids = self.doc_ids[:0]
        top_scores = self.points[:0]
        start = 0
        stop = self.blocks if cutoff else min(k, self.blocks)
        while start < stop:
            doc_indices, scores = self._evaluate(
                long_ranks, short_list_scores, start, stop, threshold
            )
            ids = self.doc_ids[doc_indices]
            is_competitive = (scores > threshold) | (scores == threshold) & (
                ids < cutoff_id
            )
            if is_competitive.any():
                ids = np.append(top_ids, ids[is_competitive])
                scores = np.append(top_scores, scores[is_competitive])
                order = np.lexsort((ids, -scores))[:k]
                top_ids, top_scores = ids[order], scores[order]
                if len(order) == k:
                    threshold, cutoff_id = top_scores[-1], top_ids[-1]
            start = stop
            stop = min(stop * (1 + WAVE_GROWTH_FACTOR), self.blocks)
        return top_ids, top_scores

    def _evaluate(
        self,
        long_ranks: np.ndarray,
        short_list_scores: np.ndarray,
        start: int,
        stop: int,
        threshold: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and scaled scores of documents in blocks [start, stop) whose upper bound reaches `threshold`."""
        window = slice(start * BLOCK_DOCUMENTS, stop * BLOCK_DOCUMENTS)
        # Lists before the pivot are non-essential: together they can't reach the threshold, so only later lists yield candidates.
        pivot = np.searchsorted(np.cumsum(self.list_max[long_ranks]), threshold)
        non_essential = long_ranks[:pivot]
        essential = long_ranks[pivot:]
        partial_scores = short_list_scores[window] + self.long_points[
            essential, window
        ].sum(axis=0)
        # Shallow pass: compute upper bounds using only the block maxima of the non-essential lists.
        upper_bounds = partial_scores + np.repeat(
            self.block_max[non_essential, start:stop].sum(axis=0), BLOCK_DOCUMENTS
        )
        doc_indices = np.arange(window.start, window.stop)
        # Deep passes: replace block maxima with exact scores, rarer terms first, while the bound reaches the threshold.
        for ranks in (
            non_essential[pivot // 2 :, None],
            non_essential[: pivot // 2, None],
        ):
            candidates = np.flatnonzero(upper_bounds >= threshold)
            doc_indices = doc_indices[candidates]
            slack = (
                self.block_max[ranks, doc_indices // BLOCK_DOCUMENTS]
                - self.long_points[ranks, doc_indices]
            )
            upper_bounds = upper_bounds[candidates] - slack.sum(axis=0)
        return doc_indices, upper_bounds

"""Score texts with a word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996).

A *context* is the last few tokens before a position. The tree keeps contexts that are frequent and that predict
the next token markedly better than their own suffix does. Tokens are ASCII-lowercased words plus one boundary
token at the end of each text. Words and contexts are identified by 64-bit hashes.

An *n-gram* of depth d is a context of d tokens plus its next token, and therefore a context of d + 1 tokens for the
following position. N-grams are counted one depth at a time. Only those that may be frequent are extended; this
pruning is lossless because no n-gram occurs more often than its substrings. Scoring looks up only the n-grams that
may be, or follow, a context in the tree. In both cases `KeyFilter` is only an optimization; exact counts determine
the result.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from carelake.llm.arrays import (
    count_values,
    group_hashes,
    mix64,
    lengths_to_offsets,
    pack,
    apply_in_chunks,
    unpack,
)
from carelake.llm.blocks import NO_BLOCK, group_by_partition_id
from carelake.llm.frames import store
from carelake.llm.key_filter import KeyFilter
from carelake.llm.parcels import (
    MESSAGE_SCHEMA,
    encode_responses,
    encode_messages,
    filter_by_depth,
    decode_messages,
    decode_responses,
)
from carelake.llm.text import hash_words, slice_batches
from carelake.operators.joins import union_all
from carelake.sources.scratch import materialize, materialized

# Approximate tokens per block of whole texts. The key space also gets one bucket per this many tokens.
# A task needs about 100 bytes of Python memory per token.
BLOCK_TOKENS = 3_000_000
# Hash of the token that ends a text and also serves as the context of its first word.
BOUNDARY_TOKEN = 2
# Candidate weights for interpolating a context's own counts with the distribution of its suffix.
INTERPOLATION_WEIGHTS = (0.03, 0.1, 0.2, 0.35, 0.5, 0.7, 0.9, 0.98)
SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)
# `choice` is the 1-based index of the context's weight in `INTERPOLATION_WEIGHTS`.
CONTEXT_SCHEMA = "depth int, bucket int, context long, choice int"
# A block is identified by its input partition and its `number` within that partition.
_TOKEN_BLOCK_SCHEMA = "number int, tokens long, doc_ids array<long>, lengths binary, words binary, codes binary"
# Blocks are large and already compressed. One file per block spreads them over tasks regardless of input partitioning.
_BLOCK_WRITE_OPTIONS = {
    "maxRecordsPerFile": "1",
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class SuffixTree:
    """A trained model whose `contexts` and per-depth n-gram `counts` stay distributed over `buckets`.

    `frequent` holds one filter per depth, matching the n-grams that were extended.
    """

    contexts: DataFrame
    counts: tuple[DataFrame, ...]
    frequent: tuple[KeyFilter, ...]
    buckets: int
    min_count: float
    tokens: int
    vocabulary: int


def train_suffix_tree(
    documents: DataFrame,
    max_depth: int = 4,
    min_frequency: float = 0.0,
    min_count: int = 20,
    min_divergence: float = 5.0,
) -> SuffixTree:
    """Train on the full `text` of every row. Nulls are treated as empty, and duplicate rows count each time.

    Every context of up to `max_depth` tokens that precedes at least `min_count` tokens is tested, regardless of
    corpus size. If `min_frequency` is set, the context must also precede that fraction of all tokens. Its
    distribution interpolates its own relative counts with its suffix's distribution. It is kept if its count times
    the Kullback-Leibler divergence between the two reaches `min_divergence` nats. The test uses leave-one-out
    counts; otherwise a large vocabulary would make every context look informative. The interpolation weight is
    chosen to maximize this gain.

    Empty input produces a root-only tree with an empty vocabulary.
    """
    encoded = _tokenize_to_blocks(
        documents.select(F.xxhash64("doc_id").alias("doc_id"), "text")
    )
    with materialized(encoded, _BLOCK_WRITE_OPTIONS) as rows:
        return _grow_tree(
            _TokenBlocks.of(rows), max_depth, min_frequency, min_count, min_divergence
        )


def _grow_tree(
    blocks: "_TokenBlocks",
    max_depth: int,
    min_frequency: float,
    min_count: float,
    min_divergence: float,
) -> SuffixTree:
    num_tokens = blocks.tokens
    buckets, min_count = num_tokens // BLOCK_TOKENS + 1, max(
        min_count, min_frequency * num_tokens
    )

    counts, responses, frequent = [], [], []
    for depth in range(max_depth + 1):
        partial_counts = blocks.send(
            partial(_count_block_ngrams, frequent=tuple(frequent), buckets=buckets)
        )
        by_bucket = group_by_partition_id(partial_counts, "bucket", buckets)
        merged = store(
            by_bucket.applyInArrow(
                lambda messages: _merge_counts(messages, buckets), MESSAGE_SCHEMA
            )
        )
        counts.append(merged.filter(f"block = {NO_BLOCK}"))
        responses.append(merged.filter(f"block != {NO_BLOCK}"))
        if depth < max_depth:
            frequent.append(
                _context_filter(
                    _frequent_keys(counts[-1], min_count), num_tokens, min_count
                )
            )
    vocab_size = counts[0].agg(F.sum("size")).first()[0] or 0

    def emit_context_stats(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        # A context whose next tokens all occur once has a negative divergence.
        min_ngram_count = 2 if min_divergence >= 0 else 1
        depth_stats = enumerate(
            _iter_context_stats(
                _iter_levels(block, block_responses, frequent),
                num_tokens,
                min_count,
                min_ngram_count,
            ),
            1,
        )
        return pa.concat_tables(
            encode_messages(depth, _block_id(block), buckets, *columns)
            for depth, columns in depth_stats
        )

    def select_contexts(stats: pa.Table) -> pa.Table:
        depths = pc.unique(stats["depth"]).to_pylist()
        return pa.concat_tables(
            _select_informative_contexts(stats, depth, min_divergence)
            for depth in depths
        )

    context_stats = (
        blocks.apply(responses, emit_context_stats, MESSAGE_SCHEMA)
        if max_depth
        else responses[0].limit(0)
    )
    contexts = store(
        group_by_partition_id(context_stats, "bucket", buckets).applyInArrow(
            select_contexts, CONTEXT_SCHEMA
        )
    )
    return SuffixTree(
        contexts,
        tuple(counts),
        tuple(frequent),
        buckets,
        min_count,
        num_tokens,
        vocab_size,
    )


def score_texts(documents: DataFrame, tree: SuffixTree) -> DataFrame:
    """Return `doc_id`, `n_tokens`, `n_known` (tokens seen in training), `base_score` and `score` for every row.

    `score` is the log10 probability of the whole text, with each token predicted by its longest context in the
    tree. `base_score` uses only the root, which adds 0.5 to the count of each known token and of one unknown token.

    A null or empty text consists of just the boundary token. Null ids and duplicate rows are kept, other columns
    are ignored, and empty input produces empty output.
    """
    num_depths = len(tree.counts)
    buckets = tree.buckets
    frequent = tree.frequent
    root_total = tree.tokens + 0.5 * (tree.vocabulary + 1)
    context_filter = _context_filter(
        tree.contexts.select("context"), tree.tokens, tree.min_count
    )

    def build_requests(block: pa.RecordBatch, depths: list[int]) -> pa.Table:
        requests = (
            [
                encode_messages(
                    0, _block_id(block), buckets, _unpack_column(block, "words")
                )
            ]
            if 0 in depths
            else []
        )
        for depth, (_, keys) in zip(
            range(1, depths[-1] + 1),
            _iter_scoring_ngrams(*_unpack_tokens(block), frequent, context_filter),
        ):
            if depth in depths:
                requests.append(
                    encode_messages(
                        depth, _block_id(block), buckets, count_values(keys)[0]
                    )
                )
        return pa.concat_tables(requests)

    def score_block(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        (words, codes), lengths = _unpack_tokens(block), _unpack_column(
            block, "lengths"
        ).view(np.int64)
        starts = lengths_to_offsets(lengths)[:-1]
        ngram_counts, ngram_weight_ids = decode_responses(
            filter_by_depth(block_responses, 0), 2
        )
        # For each position, `counts` and `weight_ids` describe its n-gram at the previous depth.
        counts = ngram_counts[codes]
        weight_ids = ngram_weight_ids.astype(np.uint8)[codes]
        probability = (counts + 0.5) / root_total
        columns = {
            "doc_id": block["doc_ids"][0].values,
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(np.log10(probability), starts),
        }

        def interpolate(positions: np.ndarray, occurrences: np.ndarray) -> np.ndarray:
            weights = np.take((0.0, *INTERPOLATION_WEIGHTS), weight_ids[positions - 1])
            suffix_probability = probability[positions]
            return suffix_probability + weights * (
                occurrences / np.maximum(counts[positions - 1], 1) - suffix_probability
            )

        for depth, (positions, keys) in enumerate(
            _iter_scoring_ngrams(words, codes, frequent, context_filter), 1
        ):
            ngram_indices = group_hashes(keys)[2]
            ngram_counts, ngram_weight_ids = decode_responses(
                filter_by_depth(block_responses, depth), 2
            )
            ngram_counts = ngram_counts[ngram_indices]
            ngram_weight_ids = ngram_weight_ids.astype(np.uint8)[ngram_indices]
            probability[positions] = apply_in_chunks(
                interpolate, positions, ngram_counts
            )
            weight_ids.fill(0)
            counts[positions], weight_ids[positions] = ngram_counts, ngram_weight_ids
        return pa.table(
            columns | {"score": np.add.reduceat(np.log10(probability), starts)}
        )

    encoded = _tokenize_to_blocks(
        documents.select(F.col("doc_id").cast("long"), "text")
    )
    blocks = _TokenBlocks.of(materialize(encoded, _BLOCK_WRITE_OPTIONS))
    responses = []
    # If the input is much larger than the training corpus, replicate each bucket to spread its lookup requests.
    num_replicas = max(round(blocks.tokens / (buckets * BLOCK_TOKENS)), 1)
    contexts = _group_by_replica(
        tree.contexts.withColumn("block", F.lit(NO_BLOCK)), buckets, num_replicas
    )
    # Bigrams are about half of the requests. Look them up in a separate pass so only half are on disk at a time.
    for is_bigram_pass in (True, False):
        if depths := [
            depth for depth in range(num_depths) if (depth == 1) == is_bigram_pass
        ]:
            messages = union_all(
                blocks.send(partial(build_requests, depths=depths)),
                *(tree.counts[depth] for depth in depths),
            )
            responses.append(
                store(
                    _group_by_replica(messages, buckets, num_replicas)
                    .cogroup(contexts)
                    .applyInArrow(_lookup_ngrams, MESSAGE_SCHEMA)
                )
            )
    return blocks.apply(responses, score_block, SCORE_SCHEMA)


def _group_by_replica(rows: DataFrame, buckets: int, num_replicas: int) -> GroupedData:
    """Group rows by bucket replica. Model rows go to every replica, and each block's rows go to just one."""
    replica_ids_expr = f"if(block = {NO_BLOCK}, sequence(0, {num_replicas - 1}), array(block % {num_replicas}))"
    replicated = rows.selectExpr(
        "*",
        f"explode(transform({replica_ids_expr}, n -> bucket * {num_replicas} + n)) AS copy",
    )
    return group_by_partition_id(replicated, "copy", buckets * num_replicas)


@dataclass(frozen=True)
class _TokenBlocks:
    """Materialized `_TOKEN_BLOCK_SCHEMA` rows, one per `block`, so passes don't reshuffle or retokenize the texts."""

    rows: DataFrame
    count: int
    tokens: int

    @classmethod
    def of(cls, rows: DataFrame) -> "_TokenBlocks":
        """Assign consecutive block ids from 0. Only two aggregates per input partition are collected."""
        partition_stats = (
            rows.groupBy("part")
            .agg(F.count("*").alias("blocks"), F.sum("tokens").alias("tokens"))
            .collect()
        )
        block_counts = np.zeros(
            max((row.part for row in partition_stats), default=0) + 1, np.int64
        )
        block_counts[[row.part for row in partition_stats]] = [
            row.blocks for row in partition_stats
        ]
        block_id = F.expr(
            f"array({', '.join(map(str, lengths_to_offsets(block_counts)))})[part] + number"
        )
        return cls(
            rows.withColumn("block", block_id),
            max(int(block_counts.sum()), 1),
            sum(row.tokens for row in partition_stats),
        )

    def apply(
        self,
        responses: list[DataFrame],
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block with its responses and apply `func` to the pair."""
        blocks = group_by_partition_id(self.rows, "block", self.count)
        return blocks.cogroup(
            group_by_partition_id(union_all(*responses), "block", self.count)
        ).applyInArrow(func, schema)

    def send(self, build_messages: Callable[[pa.RecordBatch], pa.Table]) -> DataFrame:
        """Build each block's messages map-side, in the task that reads the block."""

        def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in range(len(batch)):
                    yield from filter(
                        len, build_messages(batch.slice(row, 1)).to_batches()
                    )

        return self.rows.select("block", "words", "codes").mapInArrow(
            map_blocks, MESSAGE_SCHEMA
        )


def _tokenize_to_blocks(texts: DataFrame) -> DataFrame:
    """Tokenize texts map-side into `_TOKEN_BLOCK_SCHEMA` rows plus `part`. `codes` index into the sorted `words`."""
    block_tokens = BLOCK_TOKENS

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_number, chunks, num_tokens = 0, [], 0
        for batch in slice_batches(batches):
            hashes, lengths = hash_words(pc.ascii_lower(batch["text"]))
            # Copy the ids so they don't keep the batch's texts in memory.
            doc_ids = pa.concat_arrays([batch["doc_id"]])
            chunks.append(
                (
                    doc_ids,
                    lengths + 1,
                    np.insert(hashes, np.cumsum(lengths), BOUNDARY_TOKEN),
                )
            )
            num_tokens += len(hashes) + len(lengths)
            if num_tokens >= block_tokens:
                yield _encode_block(block_number, *zip(*chunks))
                block_number = block_number + 1
                chunks = []
                num_tokens = 0
        if chunks:
            yield _encode_block(block_number, *zip(*chunks))

    return texts.mapInArrow(encode, _TOKEN_BLOCK_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )


def _encode_block(
    block_number: int,
    doc_ids: Sequence[pa.Array],
    lengths: Sequence[np.ndarray],
    token_hashes: Sequence[np.ndarray],
) -> pa.RecordBatch:
    words, _, codes = group_hashes(np.concatenate(token_hashes))
    ids = pa.concat_arrays(doc_ids)
    return pa.record_batch(
        {
            "number": pa.array([block_number], pa.int32()),
            "tokens": [len(codes)],
            "doc_ids": pa.ListArray.from_arrays([0, len(ids)], ids),
            "lengths": [pack(np.concatenate(lengths))],
            "words": [pack(words)],
            "codes": [pack(codes)],
        }
    )


def _frequent_keys(counts: DataFrame, min_count: float) -> DataFrame:
    def select_frequent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                keys, totals = decode_messages(pa.table(batch.slice(row, 1)), 1)
                yield pa.record_batch(
                    [keys[totals >= min_count].view(np.int64)], ["key"]
                )

    return counts.mapInArrow(select_frequent, "key long")


def _context_filter(keys: DataFrame, num_tokens: int, min_count: float) -> KeyFilter:
    """Build a filter with one bit per n-gram that could be frequent at one depth; real text has far fewer."""
    return KeyFilter.of(keys, num_tokens / max(min_count, 1))


def _unpack_column(block: pa.Table, name: str) -> np.ndarray:
    return unpack(block[name][0].as_py(), 1)[0]


def _block_id(block: pa.Table) -> int:
    return block["block"][0].as_py()


def _unpack_tokens(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return _unpack_column(block, "words"), _unpack_column(block, "codes").astype(
        np.int32
    )


@dataclass(frozen=True)
class _NgramLevel:
    """A block's n-grams at one depth, with their sorted `keys` and corpus-wide `counts`.

    `grams` maps each position that has such an n-gram to an index into those arrays. `marked` holds one position
    for each n-gram whose statistics this block is responsible for emitting.
    """

    keys: np.ndarray
    counts: np.ndarray
    grams: np.ndarray
    marked: np.ndarray

    def counts_at(self, positions: np.ndarray) -> np.ndarray:
        return self.counts[self.grams[positions]]


def _iter_candidate_ngrams(
    words: np.ndarray, codes: np.ndarray, frequent: Sequence[KeyFilter]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth from 1, yield the positions and keys of the n-grams whose contexts may be frequent."""
    token_hashes = apply_in_chunks(words.take, codes)
    is_word = token_hashes != BOUNDARY_TOKEN

    def extend_keys(
        prefix_keys: np.ndarray, prefix_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        return mix64(
            prefix_keys.take(prefix_indices) * np.uint64(3)
            + token_hashes.take(positions)
        )

    keys = token_hashes
    for depth, key_filter in enumerate(frequent):
        # A text's boundary token is the one-token context of the next text; the last one wraps around to the first.
        if not depth:
            positions = np.flatnonzero(
                np.roll(apply_in_chunks(key_filter.passes(words).take, codes), 1)
            )
            prefix_indices = positions - 1
        else:
            prefix_indices = np.flatnonzero(
                key_filter.passes(keys) & is_word.take(positions)
            )
            positions = positions.take(prefix_indices)
            positions += 1
        keys = apply_in_chunks(partial(extend_keys, keys), prefix_indices, positions)
        yield positions, keys


def _count_block_ngrams(
    block: pa.RecordBatch, frequent: Sequence[KeyFilter], buckets: int
) -> pa.Table:
    """Encode a block's distinct n-grams and their counts as messages, at the first depth that has no filter yet."""
    words, codes = _unpack_tokens(block)
    if not frequent:
        return encode_messages(0, _block_id(block), buckets, words, np.bincount(codes))
    *_, (_, keys) = _iter_candidate_ngrams(words, codes, frequent)
    return encode_messages(
        len(frequent), _block_id(block), buckets, *count_values(keys)
    )


def _iter_levels(
    block: pa.Table, responses: pa.Table, frequent: Sequence[KeyFilter]
) -> Iterator[_NgramLevel]:
    """Yield a block's counted n-grams for each depth from 0, with totals from `responses`. No unigram is `marked`."""
    words, codes = _unpack_tokens(block)
    yield _NgramLevel(
        words,
        decode_responses(filter_by_depth(responses, 0), 1)[0] >> 1,
        codes,
        np.empty(0, np.int64),
    )
    for depth, (positions, keys) in enumerate(
        _iter_candidate_ngrams(words, codes, frequent), 1
    ):
        ngram_indices = np.zeros_like(codes)
        distinct_keys, first_indices, ngram_indices[positions] = group_hashes(keys)
        flagged_totals = decode_responses(filter_by_depth(responses, depth), 1)[0]
        yield _NgramLevel(
            distinct_keys,
            flagged_totals >> 1,
            ngram_indices,
            positions[first_indices[flagged_totals & 1 == 1]],
        )


def _iter_scoring_ngrams(
    words: np.ndarray,
    codes: np.ndarray,
    frequent: Sequence[KeyFilter],
    context_filter: KeyFilter,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth from 1, yield the positions and keys of the n-grams that may be, or follow, a tree context."""
    is_context = context_filter.passes(words)[codes]
    for depth, (positions, keys) in enumerate(
        _iter_candidate_ngrams(words, codes, frequent), 1
    ):
        needs_lookup = np.roll(is_context, 1)[positions]
        if depth < len(frequent):
            context_indices = np.flatnonzero(context_filter.passes(keys))
            context_indices = context_indices[
                frequent[depth].passes(keys[context_indices])
            ]
            is_context.fill(False)
            needs_lookup[context_indices] = is_context[positions[context_indices]] = (
                True
            )
        yield positions.compress(needs_lookup), keys.compress(needs_lookup)


def _merge_counts(partial_counts: pa.Table, buckets: int) -> pa.Table:
    """Sum a bucket's partial counts and respond to each block with the totals.

    Each response value is twice the total, with the low bit set for exactly one block that contains the n-gram.
    An additional `NO_BLOCK` message holds all n-grams and totals for the model.
    """
    depth = partial_counts["depth"][0].as_py()
    partial_counts = filter_by_depth(partial_counts, depth)
    keys, counts = decode_messages(partial_counts, 1)
    distinct_keys, first_indices, group_indices = group_hashes(keys)
    totals = np.bincount(group_indices, counts).astype(np.int64)
    flagged_totals = (2 * totals)[group_indices]
    flagged_totals[first_indices] += 1
    return pa.concat_tables(
        [
            encode_responses(partial_counts, flagged_totals),
            encode_messages(depth, NO_BLOCK, buckets, distinct_keys, totals),
        ]
    )


def _lookup_ngrams(parcels: pa.Table, contexts: pa.Table) -> pa.Table:
    """Respond to a bucket's lookup requests with each n-gram's model count and its `choice` as a context."""
    return pa.concat_tables(
        _lookup_ngrams_at_depth(
            filter_by_depth(parcels, depth),
            contexts.filter(pc.equal(contexts["depth"], depth + 1)),
        )
        for depth in pc.unique(parcels["depth"]).to_pylist()
    )


def _lookup_ngrams_at_depth(parcels: pa.Table, contexts: pa.Table) -> pa.Table:
    model, requests = (
        parcels.filter(compare(parcels["block"], NO_BLOCK))
        for compare in (pc.equal, pc.not_equal)
    )
    # N-grams not seen in training map to a trailing all-zero sentinel entry.
    keys, counts = (np.pad(column, (0, 1)) for column in decode_messages(model, 1))
    weight_ids = np.zeros(len(keys), np.uint8)
    weight_ids[
        np.searchsorted(keys[:-1], contexts["context"].to_numpy().view(np.uint64))
    ] = contexts["choice"].to_numpy()
    (requested_keys,) = decode_messages(requests, 0)
    indices = np.searchsorted(keys[:-1], requested_keys)
    indices[keys[indices] != requested_keys] = -1
    return encode_responses(requests, counts[indices], weight_ids[indices])


def _iter_context_stats(
    levels: Iterator[_NgramLevel],
    num_tokens: int,
    min_count: float,
    min_ngram_count: int,
) -> Iterator[list[np.ndarray]]:
    """For each depth from 1, yield statistics for a block's `marked` n-grams seen at least `min_ngram_count` times.

    The columns are the context (the sort key) and the counts of the n-gram, the context and their two suffixes.
    Contexts that occur fewer than `min_count` times are skipped.
    """
    second_prev_level, prev_level = None, next(levels)
    for level in levels:
        positions = level.marked[level.counts_at(level.marked) >= min_ngram_count]
        positions = positions[prev_level.counts_at(positions - 1) >= min_count]
        positions = positions[np.argsort(prev_level.grams[positions - 1])]
        suffix_counts = prev_level.counts_at(positions), (
            second_prev_level.counts_at(positions - 1)
            if second_prev_level
            else np.full(len(positions), num_tokens)
        )
        yield [
            prev_level.keys[prev_level.grams[positions - 1]],
            level.counts_at(positions),
            prev_level.counts_at(positions - 1),
            *suffix_counts,
        ]
        second_prev_level, prev_level = prev_level, level


def _select_informative_contexts(
    stats: pa.Table, depth: int, min_divergence: float
) -> pa.Table:
    """Return `CONTEXT_SCHEMA` rows for the contexts of one bucket and depth that pass the divergence test."""
    keys, counts, totals, suffix_counts, suffix_totals = decode_messages(
        filter_by_depth(stats, depth), 4
    )
    contexts, first_indices, context_indices = group_hashes(keys)
    probabilities = (counts - 1) / np.maximum(totals - 1, 1)
    lift = (
        probabilities
        / np.maximum((suffix_counts - 1) / np.maximum(suffix_totals - 1, 1), 1e-300)
        - 1
    )
    # Next tokens that no block emitted are singletons, which have a lift of -1.
    singleton_counts = totals[first_indices] - np.bincount(context_indices, counts)
    gains = np.array(
        [
            np.bincount(context_indices, counts * np.log1p(w * lift))
            + singleton_counts * np.log1p(-w)
            for w in INTERPOLATION_WEIGHTS
        ]
    )
    selected = np.flatnonzero(gains.max(axis=0) >= min_divergence)
    return pa.table(
        {
            "depth": np.full(len(selected), depth, np.int32),
            "bucket": np.full(len(selected), stats["bucket"][0].as_py(), np.int32),
            "context": contexts[selected].view(np.int64),
            "choice": gains.argmax(axis=0)[selected].astype(np.int32) + 1,
        }
    )

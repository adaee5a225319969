"""Tests for the array, text and counting helpers against pure Python equivalents."""

import itertools
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from carelake.llm.arrays import count_values, pack, unpack
from carelake.llm.blocks import Blocks, histogram
from carelake.llm.frames import collect_in_batches, store, unwrap_row, wrap_row
from carelake.llm.ranges import Ranges, to_sortable_hex
from carelake.llm.text import (
    character_ngrams,
    normalize_text,
    hash_words,
    slice_batches,
)
from tests.llm.support import documents, reference_tokenize, generate_text
from tests.support import create_df, rows

TEXTS = st.lists(
    st.none() | st.text("aBéÑ字7 \t\n\x0b.,_— 😀", max_size=12), max_size=6
)


def hash_word(word: str) -> int:
    return hash_words(pa.array([word]))[0].item()


@given(TEXTS)
@settings(deadline=None)
def test_normalization_keeps_alphanumeric_tokens(texts):
    column = pa.array(["skipped", *texts], pa.string()).slice(1)
    assert normalize_text(column).to_pylist() == [
        " ".join(reference_tokenize(text)) for text in texts
    ]


@given(TEXTS)
@settings(deadline=None)
def test_splits_words_on_ascii_whitespace(texts):
    tokenized_texts = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    hashes, lengths = hash_words(pa.array(texts, pa.string()))
    assert lengths.tolist() == list(map(len, tokenized_texts))
    assert hashes.tolist() == [
        hash_word(word) for words in tokenized_texts for word in words
    ]


def test_word_hash_depends_on_every_byte_at_any_length():
    words = {
        "a" * prefix_len + char + "a" * suffix_len
        for prefix_len in range(70)
        for suffix_len in range(70)
        for char in "ab\0"
    }
    assert len(set(hash_words(pa.array([" ".join(words)]))[0])) == len(words)


@given(TEXTS)
@settings(deadline=None)
def test_ngrams_do_not_cross_text_boundaries(texts):
    normalized = normalize_text(pa.array(texts, pa.string()))
    text_indices, features = character_ngrams(normalized, (2, 5), 20)
    for index, text in enumerate(normalized.to_pylist()):
        expected = character_ngrams(pa.array([text]), (2, 5), 20)[1]
        assert features[text_indices == index].tolist() == expected.tolist()
        assert len(expected) == (len(text) + 1 + max(len(text) - 2, 0) if text else 0)


@given(st.lists(st.tuples(st.integers(0, 2**64 - 1), st.integers(0, 9))))
def test_pack_unpack_round_trip(pairs):
    columns = np.array(pairs, np.uint64).reshape(-1, 2).T
    assert unpack(pack(*columns), 2).tolist() == columns.tolist()


def test_batch_slicing_preserves_texts():
    texts = ["a" * 200_000, None, "b" * 900_000, "c", ""]
    batches = list(slice_batches([pa.record_batch([pa.array(texts)], ["text"])]))
    assert (
        len(batches) > 1
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )


def test_each_block_receives_global_counts_for_its_keys(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 30) for _ in range(60)] + ["", None]

    def count_words(block):
        return count_values(hash_words(block["text"])[0])

    def build_totals_table(block, totals):
        return pa.table({"key": count_words(block)[0].astype(str), "total": totals})

    blocks = Blocks.deal(documents(spark, texts), 0, "doc_id")
    totals_df = blocks.with_totals(
        blocks.tally(count_words, buckets=5).answered(),
        build_totals_table,
        "key string, total long",
    )
    expected = Counter(
        str(hash_word(word)) for text in texts[:60] for word in text.split()
    )
    assert set(rows(totals_df)) == set(expected.items())


def test_histogram_aggregates_across_partitions(spark):
    counts = histogram(
        documents(spark, ["x"] * 100), lambda batch: batch["doc_id"].to_numpy() % 30, 33
    )
    assert counts.tolist() == [4] * 10 + [3] * 20 + [0] * 3


def test_batches_respect_size_limit_and_include_all_rows(spark):
    df = spark.range(20).selectExpr(
        "id", "binary(repeat('x', int(id) * 50)) AS payload"
    )
    batches = list(collect_in_batches(df, "payload", 900))
    assert sorted(row.id for batch in batches for row in batch) == list(range(20))
    assert all(
        len(batch) == 1 or sum(len(row.payload) for row in batch) <= 900
        for batch in batches
    )


def test_unwrap_row_restores_columns_and_overwrites_on_name_conflict(spark):
    df = create_df(spark, "`a.b` int, row int, SIZE int", [(1, 2, 3)])
    result_df = unwrap_row(wrap_row(df, size=F.lit(9)), ["size"])
    assert result_df.columns == ["a.b", "row", "size"] and rows(result_df) == [
        (1, 2, 9)
    ]


def test_prefix_sums_distribute_skewed_group_across_partitions(spark):
    df = spark.range(4000).select(
        "id",
        to_sortable_hex(F.col("id")).alias("position"),
        (F.col("id") % 7).alias("n"),
        (F.col("id") % 10 > 0).alias("g"),
    )
    prefix_sums_df = Ranges.of(store(df)).sums_before(df, ["n"], ["g"])
    actual = rows(prefix_sums_df, "g", "id", "n", "n_before", "spark_partition_id()")
    for _, group in itertools.groupby(actual, key=lambda row: row[0]):
        _, _, values, prefix_sums, _ = zip(*group)
        assert list(prefix_sums) == [0, *itertools.accumulate(values)][:-1]
    assert max(Counter(row[-1] for row in actual).values()) < 1000

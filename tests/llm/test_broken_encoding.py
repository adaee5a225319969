"""Tests that the text operators handle invalid UTF-8. The corrupted texts are synthetic."""

import random

import pyarrow as pa
import pytest

from carelake.llm.decontamination import flag_contamination
from carelake.llm.language import filter_by_language, train_language_model
from carelake.llm.near_duplicates import near_duplicate_clusters
from carelake.llm.search import build_index, search
from carelake.llm.suffix_tree import score_texts, train_suffix_tree
from carelake.llm.text import normalize_text, lower_case
from carelake.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import generate_text
from tests.support import create_df, rows

ORIGINAL, OTHER = (generate_text(random.Random(seed), 200) for seed in (20, 21))
# The original text plus two words: one with an invalid byte, and a truncated multibyte character.
INVALID_UTF8 = ORIGINAL.encode() + b" a\xffb \xe2\x82"


@pytest.fixture(scope="module")
def corpus(spark):
    data = [(0, ORIGINAL.encode()), (1, INVALID_UTF8), (2, OTHER.encode())]
    return create_df(spark, "doc_id long, raw binary", data).selectExpr(
        "doc_id", "string(raw) AS text", "'en' AS lang"
    )


def test_truncated_character_does_not_consume_bytes_from_next_text():
    texts = (
        pa.array([b"skipped", b"A\xc3", b"\x84B", None, "Ä".encode()])
        .view(pa.string())
        .slice(1)
    )
    assert lower_case(texts).to_pylist() == ["a\ufffd", "\ufffdb", "", "ä"]
    assert normalize_text(texts).to_pylist() == ["a", "b", "", "ä"]


def test_language_filter_preserves_invalid_bytes(corpus):
    filtered_df = filter_by_language(corpus, train_language_model(corpus))
    assert rows(filtered_df.filter("doc_id = 1"), "binary(text)", "lang") == [
        (INVALID_UTF8, "en")
    ]


def test_corrupted_copy_is_near_duplicate(corpus):
    assert rows(near_duplicate_clusters(corpus), "doc_id", "class_id") == [
        (0, 0),
        (1, 0),
        (2, 2),
    ]


def test_corrupted_benchmark_item_matches_both_copies(corpus):
    benchmark_df = corpus.filter("doc_id = 1").selectExpr("doc_id AS item_id", "text")
    assert rows(
        flag_contamination(corpus, benchmark_df).filter("contaminated"), "doc_id"
    ) == [(0,), (1,)]


def test_corrupted_query_ranks_exact_match_above_original(corpus):
    queries_df = corpus.filter("doc_id = 1").selectExpr("doc_id AS query_id", "text")
    assert rows(search(build_index(corpus), queries_df, k=2), "rank", "doc_id") == [
        (1, 1),
        (2, 0),
    ]


def test_scoring_handles_invalid_utf8(corpus):
    assert rows(
        score_texts(corpus, train_suffix_tree(corpus)), "doc_id", "n_tokens"
    ) == [(0, 201), (1, 203), (2, 201)]
    model = train_toxicity(corpus.selectExpr("text", "int(doc_id = 1) AS toxic"))
    assert [
        0 < score < 1 for (score,) in rows(score_toxicity(corpus, model), "score")
    ] == [True] * 3

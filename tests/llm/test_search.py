"""Test that pruned, sharded search returns the same results as exhaustive BM25 scoring."""

import math
import random
from collections import Counter

import pytest

from carelake.llm import search as search_module
from carelake.llm.search import build_index, search
from tests.llm.support import (
    documents,
    reference_tokenize,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows

QUERIES_SCHEMA = "query_id long, text string"


def reference_search(texts: list[str], queries: list[str], k: int) -> list[tuple]:
    term_freqs = [Counter(reference_tokenize(text)) for text in texts]
    doc_freqs = Counter(term for tf in term_freqs for term in tf)
    avg_doc_length = sum(tf.total() for tf in term_freqs) / len(texts)

    def bm25_score(query, tf):
        length_norm = 1.2 * (0.25 + 0.75 * tf.total() / avg_doc_length)
        idf = {
            term: math.log(
                1 + (len(texts) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )
            for term in query
        }
        return math.fsum(
            idf[term] * tf[term] * 2.2 / (tf[term] + length_norm) for term in query
        )

    hits = []
    for query_id, query in enumerate(queries):
        terms = set(reference_tokenize(query))
        top_k = sorted(
            (-bm25_score(terms, tf), doc_id) for doc_id, tf in enumerate(term_freqs)
        )[:k]
        hits += [
            (query_id, rank, doc_id, pytest.approx(-s, abs=1e-6))
            for rank, (s, doc_id) in enumerate(top_k, 1)
            if s
        ]
    return hits


@pytest.mark.parametrize(
    ("shards", "k", "batch_bytes"), [(1, 3, 2**20), (70, 10, 2500)]
)
def test_search_matches_exhaustive_scoring(spark, configure, shards, k, batch_bytes):
    configure({"spark.sql.shuffle.partitions": str(shards)})
    rng = random.Random(13)
    texts = [generate_text(rng, rng.randint(0, 150)) for _ in range(800)] + [
        generate_text(rng, 40)
    ] * 400
    rng.shuffle(texts)
    queries = [
        *texts[:10],
        *(generate_text(rng, num_words) for num_words in (1, 1, 2, 3, 5, 8)),
        "KA, lo!",
        "absent",
    ]
    index = build_index(documents(spark, texts))
    hits_df = search(
        index,
        create_df(spark, QUERIES_SCHEMA, list(enumerate(queries))),
        k,
        batch_bytes=batch_bytes,
    )
    assert rows(hits_df) == reference_search(texts, queries, k)


def test_score_bounds_prune_most_documents(spark, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "1"})
    rng = random.Random(14)
    index = build_index(
        documents(
            spark, [generate_text(rng, rng.randint(20, 100)) for _ in range(3000)]
        )
    )
    shard = search_module._Shard(index.shards.first().asDict(), 1.2, 0.75)
    evaluate, results = shard._evaluate, []
    monkeypatch.setattr(
        shard, "_evaluate", lambda *args: results.append(evaluate(*args)) or results[-1]
    )
    shard.top(shard.sizes.argsort()[-40:], 5, None)
    assert sum(len(candidates) for candidates, _ in results) < 3000 / 3


def test_handles_edge_case_rows(spark):
    data = [
        (1, None),
        (2, ""),
        (None, "needle"),
        (3, "needle"),
        (3, "needle"),
        (4, "hay " * 300_000 + "needle"),
    ]
    index = build_index(
        with_conflicting_columns(
            create_df(spark, "doc_id long, text string", data), "score"
        )
    )
    queries_df = create_df(
        spark,
        QUERIES_SCHEMA,
        [(1, None), (2, "?"), (None, "hay"), (3, "needle"), (3, "needle")],
    )
    assert rows(
        search(index, with_conflicting_columns(queries_df)),
        "query_id",
        "rank",
        "doc_id",
    ) == [
        (None, 1, 4),
        (3, 1, 3),
        (3, 1, 3),
        (3, 2, 3),
        (3, 2, 3),
        (3, 3, 4),
        (3, 3, 4),
    ]
    assert rows(search(index, queries_df.limit(0))) == []
    assert rows(search(build_index(documents(spark, [])), queries_df)) == []

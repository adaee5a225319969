"""Tests that each corpus pipeline stage transforms the previous stage's output. The corpus is synthetic."""

import random
from collections import Counter

import corpus_pipeline
from carelake.llm.frames import store
from tests.llm.support import (
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import create_df, rows

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def write_corpus(spark, data_dir, data: list[tuple], benchmark_items: list[str]) -> str:
    with_conflicting_columns(
        create_df(spark, DOCUMENTS_SCHEMA, data), "shard"
    ).write.parquet(f"{data_dir}/documents.parquet")
    create_df(
        spark, "item_id long, text string", list(enumerate(benchmark_items))
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_produces_expected_output(spark, tmp_path):
    rng = random.Random(18)
    benchmark_item = generate_text(rng, 30)
    clean_docs = [
        (doc_id, generate_text(rng, 200), "en", "abc"[doc_id % 3], 900)
        for doc_id in range(60)
    ]
    valid_edge_cases = [
        (None, generate_text(rng, 200), None, None, None),
        (60, generate_text(rng, 50_000), "en", "c", 10**5),
    ]
    no_language_docs = [
        (70, None, "en", "a", 0),
        (71, "", "en", "a", 0),
        (72, "12 345 !!!", "en", "a", 10),
    ]
    duplicates = [
        clean_docs[0],
        (80, *clean_docs[1][1:]),
        (81, replace_random_words(rng, clean_docs[2][1], 1), "en", "a", 900),
    ]
    contaminated_doc = (
        90,
        f"{generate_text(rng, 100)} {benchmark_item.upper()}",
        "en",
        "a",
        700,
    )
    data_dir = write_corpus(
        spark,
        tmp_path,
        [
            *clean_docs,
            *valid_edge_cases,
            *no_language_docs,
            *duplicates,
            contaminated_doc,
        ],
        [benchmark_item],
    )

    docs_df = source_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == source_df.columns
        docs_df = store(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = [doc_id for (doc_id,) in rows(docs_df, "doc_id")]

    assert ids_by_stage["language_id"] == [None, 0, *range(61), 80, 81, 90]
    assert ids_by_stage["near_dedup"] == [None, *range(61), 90]
    assert ids_by_stage["decontamination"] == [None, *range(61)]
    assert (
        set(ids_by_stage["mixing"]) < set(ids_by_stage["decontamination"])
        and max(Counter(ids_by_stage["mixing"]).values()) == 3
    )
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"] and len(
        set(rows(docs_df, "shard", "slot"))
    ) == len(ids_by_stage["mixing"])
    assert rows(corpus_pipeline.run(spark, data_dir)) == rows(docs_df)


def test_language_stage_passes_through_unlabeled_corpus(spark):
    rng = random.Random(19)
    data = [(doc_id, generate_text(rng, 50), None, "a", 300) for doc_id in range(5)]
    assert (
        rows(
            corpus_pipeline.identify_language(
                spark, create_df(spark, DOCUMENTS_SCHEMA, data), ""
            )
        )
        == data
    )


def test_handles_empty_corpus(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], []))) == []

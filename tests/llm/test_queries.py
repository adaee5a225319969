"""Test the built-in text queries on the shared datasets against DuckDB or held-out labels."""

import zlib

import pyarrow as pa
import pytest

from carelake.definitions import build_definition_sql
from carelake.llm import queries
from tests.llm.support import connect_text_tables
from tests.support import assert_same_rows, get_dataset_path, rows


@pytest.fixture
def folder():
    return get_dataset_path("sf0.01")


@pytest.fixture
def sql(folder):
    with connect_text_tables(folder) as connection:
        doc_ids = [
            doc_id
            for (doc_id,) in connection.sql("SELECT doc_id FROM documents").fetchall()
        ]
        held_out = [zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id in doc_ids]
        connection.register(
            "folds", pa.table({"doc_id": doc_ids, "held_out": held_out})
        )
        yield lambda statement: connection.sql(statement).fetchall()


def test_identical_texts_share_duplicate_class(spark, folder, sql):
    class_by_doc = dict(
        rows(queries.duplicate_classes(spark, folder), "doc_id", "class_id")
    )
    groups = sql("SELECT list(doc_id) FROM documents GROUP BY text")
    assert all(
        len({class_by_doc[doc_id] for doc_id in group}) == 1 for (group,) in groups
    )
    assert 0.95 * len(groups) < len(set(class_by_doc.values())) < len(groups)


def test_contamination_flags_only_documents_containing_benchmark_text(
    spark, folder, sql
):
    actual = rows(
        queries.benchmark_contamination(spark, folder),
        "doc_id",
        "explode(matches.item_id)",
    )
    assert actual == sorted(
        sql(
            "SELECT doc_id, item_id FROM documents d, benchmark b WHERE contains(d.text, b.text)"
        )
    )


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(spark):
    folder = get_dataset_path("sf0.1")
    scored_df = queries.toxicity_scores(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    recall, false_positive_rate = (
        scored_df.filter("held_out")
        .selectExpr(
            "avg(predicted) FILTER (WHERE toxic = 1)",
            "avg(predicted) FILTER (WHERE toxic = 0)",
        )
        .first()
    )
    assert recall > 0.8 and false_positive_rate < 0.01


def test_source_mix_preserves_corpus_size(spark, folder, sql):
    mix_df = queries.source_mix(spark, folder)
    word_count_sql = r"SELECT doc_id, len(regexp_extract_all(text, '[^\x20\x09-\x0D]+')) FROM documents ORDER BY 1"
    assert rows(mix_df, "doc_id", "size") == sql(word_count_sql)
    assert mix_df.selectExpr("sum(taken) / sum(size)").first()[0] == pytest.approx(
        1, abs=0.03
    )


def test_shard_layout_assigns_every_document(spark, folder, sql):
    layout_df = queries.shard_layout(spark, folder)
    texts = sql("SELECT doc_id, encode(text) FROM documents ORDER BY 1")
    assert rows(layout_df, "doc_id", "size", "text_crc32") == [
        (doc_id, len(raw) + 1, zlib.crc32(raw)) for doc_id, raw in texts
    ]
    assert rows(layout_df.select("shard").distinct()) == [
        (shard,) for shard in range(16)
    ]


def test_similar_documents_match_reference_sql(spark, folder, sql):
    assert_same_rows(
        rows(queries.similar_documents(spark, folder)),
        sql(build_definition_sql("similar_documents")),
    )


def test_detected_language_matches_declared_language(spark, folder, sql):
    detected = set(
        rows(
            queries.text_languages(spark, folder), "doc_id", "page_id", "text_language"
        )
    )
    page_languages = sql(
        """SELECT NULL, page_id, regexp_extract(html, 'lang="(..)', 1) FROM pages"""
    )
    doc_languages = sql("SELECT doc_id, NULL, lang FROM documents")
    assert len(detected) == len(page_languages) + len(doc_languages)
    assert all(
        len(detected & set(declared)) > 0.97 * len(declared)
        for declared in (page_languages, doc_languages)
    )


def test_likelihoods_match_reference_sql_and_improve_on_unigram_baseline(
    spark, folder, sql
):
    scored_rows = queries.text_likelihoods(spark, folder).collect()
    assert_same_rows(
        [row[:-1] for row in scored_rows],
        sql(build_definition_sql("unigram_likelihoods")),
    )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0

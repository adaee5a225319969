"""Predefined text jobs over a directory with the Parquet tables `documents`, `benchmark`, `labels` and `pages`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.llm.decontamination import flag_contamination
from carelake.llm.frames import store, word_count
from carelake.llm.language import (
    identify_languages,
    extract_page_content,
    train_language_model,
)
from carelake.llm.mixing import plan_mix
from carelake.llm.near_duplicates import near_duplicate_clusters
from carelake.llm.search import build_index, search
from carelake.llm.sharding import hilbert_shards
from carelake.llm.suffix_tree import score_texts, train_suffix_tree
from carelake.llm.toxicity import labelled_texts, score_toxicity, train_toxicity
from carelake.operators.joins import union_all

SOURCE_WEIGHTS = (5, 2, 1)
SHARD_COUNT = 16
SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _in_fold(fold: int) -> Column:
    """Return a predicate matching documents whose id hashes to `fold`, one of five deterministic folds."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return near_duplicate_clusters(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark text and report the matching items."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return flag_contamination(documents, read_table(spark, data_dir, "benchmark")).drop(
        "text"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a classifier trained with one of five folds held out."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(0).alias("held_out")
    )
    train_labels_df = read_table(spark, data_dir, "labels").filter(~_in_fold(0))
    return score_toxicity(
        documents, train_toxicity(labelled_texts(documents, train_labels_df))
    ).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2, 1."""
    sizes_df = store(
        read_table(spark, data_dir, "documents").select(
            "doc_id", "source", word_count().alias("size")
        )
    )
    return plan_mix(sizes_df, SOURCE_WEIGHTS, size=F.col("size")).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 byte-balanced shards, prunable by language, source and length."""
    return hilbert_shards(
        read_table(spark, data_dir, "documents"), SHARD_DIMENSIONS, SHARD_COUNT
    ).selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 1L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 BM25 matches in the corpus for every hundredth document id, using its full text as the query."""
    documents = read_table(spark, data_dir, "documents")
    return search(
        build_index(documents),
        documents.filter("doc_id % 100 = 0").selectExpr("doc_id AS query_id", "text"),
    )


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page from its text, markup and URL, and of each document from its text."""
    documents = read_table(spark, data_dir, "documents")
    model = train_language_model(documents)
    page_languages_df = identify_languages(
        extract_page_content(read_table(spark, data_dir, "pages")), model, "page_id"
    )
    combined_df = union_all(
        page_languages_df, identify_languages(documents.select("doc_id", "text"), model)
    )
    return combined_df.select("doc_id", *page_languages_df.columns)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under suffix tree and unigram models trained on four of five folds."""
    documents = read_table(spark, data_dir, "documents")
    tree = train_suffix_tree(documents.filter(~_in_fold(1)))
    return score_texts(documents, tree).select(
        "doc_id",
        _in_fold(1).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tree.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )

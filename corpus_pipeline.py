"""Build training shards from raw documents: identify languages, deduplicate, decontaminate, mix and shard.

Each stage consumes the full output of the previous one. All but the last preserve their input columns.
Input may contain nulls in any column, duplicate rows or extra columns; see each operator for how they are handled.
"""

from pyspark.sql import DataFrame, SparkSession

from carelake.llm.decontamination import decontaminate
from carelake.llm.frames import store
from carelake.llm.language import filter_by_language, train_language_model
from carelake.llm.mixing import mix_sources
from carelake.llm.near_duplicates import drop_near_duplicates
from carelake.llm.queries import (
    SHARD_COUNT,
    SHARD_DIMENSIONS,
    SOURCE_WEIGHTS,
    read_table,
)
from carelake.llm.sharding import hilbert_shards


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as one of the corpus's labelled languages, and set `lang` to it.

    Texts that are null, have no letters, or are in an unknown language or too mixed to classify are dropped.
    If no row has a `lang` label, there is no training data and the corpus is returned unchanged.
    """
    model = train_language_model(docs)
    return filter_by_language(docs, model) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that quote an item from the `benchmark` table in `sf_dir`. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents (at most 3x) so each source's share of words matches its weight."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a unique (`shard`, `slot`) pair to every row, including duplicates."""
    return hilbert_shards(docs, SHARD_DIMENSIONS, SHARD_COUNT)


STAGES = [
    ("language_id", identify_language),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, writing each result as Parquet to shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs

"""Near-duplicate detection by weighted MinHash over TF-IDF shingles, verified by weighted Jaccard similarity.

Boilerplate is down-weighted, so pages that share only a template are not duplicates. Identical texts are
deduplicated first, so a group of exact copies is processed once and counts once toward document frequency.
Edited words get the same weight as the rest of their text, so a near-duplicate is found however many others exist.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.blocks import Blocks
from carelake.llm.frames import fingerprint, store, unwrap_row, wrap_row
from carelake.llm.linking import cluster_sketches
from carelake.llm.weighted_minhash import SimilarityConfig, sketch_texts
from carelake.operators.grouping import aggregate
from carelake.operators.joins import lookup_join, union_all

# Used to size files: the sketches for this many bytes of text take about as much space as one narrow row.
TEXT_BYTES_PER_ROW = 1000


def near_duplicate_clusters(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return each row's `doc_id`, `class_id` (the smallest id in its cluster), `class_size` and `is_duplicate`.

    A cluster is a connected component of similar texts. The row with the smallest id is canonical, and the
    others are duplicates. Words are lowercased before comparison, and texts are never truncated.

    Null text is treated as empty. Texts without words match only exact copies, and a text shorter than the
    shingle size forms a single shingle. Null ids sort last. Duplicate rows each get the same result.
    Other columns are ignored, and empty input returns an empty DataFrame.
    """
    doc_nodes_df, clusters_df = _cluster_documents(documents, config)
    return lookup_join(doc_nodes_df, clusters_df, "node").selectExpr(
        "doc_id",
        "original.doc_id AS class_id",
        "class_size",
        "NOT (doc_id <=> original.doc_id AND node = original.node) AS is_duplicate",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one canonical row, with all its columns, per cluster from `near_duplicate_clusters`.

    If several rows share the canonical id and text, keep the one whose other columns sort first as a string.
    """
    _, clusters_df = _cluster_documents(documents, config)
    canonical_keys_df = clusters_df.filter("node = original.node").selectExpr(
        "concat_ws(' ', node, original.doc_id) AS key"
    )
    wrapped_df = wrap_row(
        documents, key=F.concat_ws(" ", fingerprint("text"), "doc_id")
    )
    dedup_window = Window.partitionBy("key").orderBy(
        F.col("row").dropFields("text").cast("string")
    )
    ranked_df = wrapped_df.join(canonical_keys_df, "key", "left_semi").withColumn(
        "repeat", F.row_number().over(dedup_window)
    )
    return unwrap_row(ranked_df.filter("repeat = 1"))


def _cluster_documents(
    documents: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return two DataFrames: `doc_id` and `node` (text fingerprint) per row, and `original` and `class_size` per node."""
    keyed_df = documents.select(
        "doc_id",
        fingerprint("text").alias("node"),
        F.expr("coalesce(text, '') AS text"),
    )
    doc_nodes_df = store(
        keyed_df.selectExpr("doc_id", "node", "octet_length(text) + 64 AS bytes")
    )
    first_row_expr = "min(struct(doc_id IS NULL AS lacks_id, doc_id, node))"
    text_stats_df = store(
        aggregate(
            doc_nodes_df, ["node", "bytes"], first=first_row_expr, copies="count(*)"
        ),
        doc_nodes_df.count(),
    )
    num_texts, total_bytes = text_stats_df.selectExpr(
        "count(*)", "coalesce(sum(bytes * copies), 0)"
    ).first()

    # Co-partition a marker with the first row of each text, so deduplication needs no second shuffle.
    markers_df = text_stats_df.selectExpr("first.doc_id", "node", "true AS is_first")
    blocks = Blocks.deal(union_all(keyed_df, markers_df), total_bytes, "doc_id", "node")
    distinct_df = aggregate(
        blocks.rows, ["block", "node"], text="max(text)", is_first="bool_or(is_first)"
    )
    sketches_df = sketch_texts(
        replace(blocks, rows=distinct_df.filter("is_first")), num_texts, config
    )
    sketches_df = store(sketches_df, total_bytes / TEXT_BYTES_PER_ROW)

    labelled_df = lookup_join(
        text_stats_df, cluster_sketches(sketches_df, config), "node"
    )
    labelled_df = store(
        labelled_df.selectExpr(
            "node", "first", "copies", "coalesce(label, node) AS label"
        ),
        num_texts,
    )
    clusters_df = aggregate(
        labelled_df, ["label"], original="min(first)", class_size="sum(copies)"
    )
    return doc_nodes_df, lookup_join(labelled_df, clusters_df, "label").select(
        "node", "original", "class_size"
    )

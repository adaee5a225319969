"""Cluster MinHash sketches into connected components of pairs that share an LSH band and are verified as similar.

Candidate pairs are never materialized as rows. Texts are partitioned into size-bounded blocks that co-locate
similar texts, and large buckets span as many blocks as needed. The first pass replicates the most representative
texts to every block of their buckets, which finds nearly all connections. The second pass replicates each text
still outside its bucket's largest cluster, so no similar candidate pair is left split across clusters.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from carelake.llm.arrays import (
    count_values,
    lengths_to_offsets,
    run_starts,
    span_indices,
)
from carelake.llm.blocks import group_by_partition_id
from carelake.llm.frames import partitions_for, store
from carelake.llm.weighted_minhash import SimilarityConfig
from carelake.operators.graph import connected_components
from carelake.operators.grouping import aggregate
from carelake.operators.joins import lookup_join, union_all

# Sizes in shingles. Texts sharing a hub are spread across blocks in tiles no larger than the average block.
TEXT_OVERHEAD = 100
TILE_SHINGLES = 50_000
BLOCK_SHINGLES = 500_000


def cluster_sketches(sketches_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Cluster materialized sketches, returning each `node` except its cluster's minimum, which is the `label`."""
    num_texts, num_shingles = sketches_df.selectExpr(
        "count(*)", f"coalesce(sum(length + {TEXT_OVERHEAD}), 0)"
    ).first()
    num_entries = num_texts * config.bands
    num_blocks = partitions_for(sketches_df.sparkSession, num_shingles, BLOCK_SHINGLES)

    def find_label_merges(members: DataFrame) -> DataFrame:
        edges_df = store(
            _find_cross_block_edges(sketches_df, members, num_blocks, config), num_texts
        )
        return connected_components(
            edges_df, "one", "other", partial(store, rows=num_texts)
        ).toDF("label", "merged")

    members = store(
        _bucket_members(
            sketches_df,
            num_texts,
            num_blocks,
            min(TILE_SHINGLES, num_shingles // num_blocks + 1),
        ),
        num_entries,
    )
    first_pass_df = find_label_merges(members)
    unresolved_df = store(
        _unresolved_bucket_members(
            store(_apply_label_merges(members, first_pass_df), num_entries)
        ),
        num_entries,
    )
    clusters_df = first_pass_df.toDF("node", "label")
    if unresolved_df.isEmpty():
        return clusters_df
    second_pass_df = find_label_merges(unresolved_df)
    return union_all(
        _apply_label_merges(clusters_df, second_pass_df),
        second_pass_df.toDF("node", "label"),
    )


def _apply_label_merges(rows: DataFrame, merges_df: DataFrame) -> DataFrame:
    columns = [
        "coalesce(merged, label) AS label" if name == "label" else name
        for name in rows.columns
    ]
    return lookup_join(rows, merges_df, "label").selectExpr(*columns)


def _bucket_members(
    sketches_df: DataFrame, texts: int, blocks: int, tile_shingles: int
) -> DataFrame:
    """Return one row per `node` and non-singleton `bucket`, with the node's assigned `block`.

    A bucket's hub is its most representative text. Each text is assigned a block based on the top-ranked hub
    of its buckets, and the hubs selected this way are flagged for replication in `travels`.
    """
    entries_df = sketches_df.selectExpr(
        "node", "shared", "length", "explode(bands) AS bucket"
    )
    hubs_df = aggregate(
        entries_df, ["bucket"], hub="max(struct(shared, node))", texts="count(*)"
    ).filter("texts > 1")
    nodes_df = store(
        aggregate(
            lookup_join(entries_df, hubs_df, "bucket", "inner"),
            ["node", "length"],
            home="max(hub).node",
            buckets="collect_list(struct(bucket, node = hub.node AS is_hub))",
        ),
        texts,
    )
    tiles_df = aggregate(
        nodes_df,
        ["home"],
        tiles=f"ceil(sum(length + {TEXT_OVERHEAD}) / {tile_shingles})",
    )
    block_expr = f"int((pmod(xxhash64(home), {blocks}) + pmod(xxhash64(node), tiles)) % {blocks})"
    return (
        lookup_join(
            lookup_join(nodes_df, tiles_df, "home"),
            tiles_df.selectExpr("home AS node", "tiles AS own_tiles"),
            "node",
        )
        .selectExpr("node", f"{block_expr} AS block", "own_tiles", "inline(buckets)")
        .selectExpr(
            "node",
            "node AS label",
            "block",
            "bucket",
            "is_hub AND own_tiles IS NOT NULL AS travels",
        )
    )


def _unresolved_bucket_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters and blocks.

    Members outside the bucket's largest cluster are flagged for replication in `travels`.
    """
    clusters_df = aggregate(
        members,
        ["bucket", "label"],
        texts="count(*)",
        low="min(block)",
        high="max(block)",
    )
    buckets_df = aggregate(
        clusters_df,
        ["bucket"],
        main="max(struct(texts, label)).label",
        is_open="count(*) > 1 AND min(low) < max(high)",
    )
    return lookup_join(
        members, buckets_df.filter("is_open"), "bucket", "inner"
    ).selectExpr("node", "label", "block", "bucket", "label != main AS travels")


def _find_cross_block_edges(
    sketches_df: DataFrame, members: DataFrame, blocks: int, config: SimilarityConfig
) -> DataFrame:
    """Find edges between labels by replicating each member flagged `travels` to every block its bucket spans."""
    bucket_blocks_df = aggregate(members, ["bucket"], blocks="collect_set(block)")
    to_replicate_df = lookup_join(
        members.filter("travels"), bucket_blocks_df, "bucket", "inner"
    )
    targets_df = aggregate(
        to_replicate_df,
        ["node", "label"],
        blocks="array_distinct(flatten(collect_list(blocks)))",
    )
    replicas_df = targets_df.selectExpr("node", "label", "explode(blocks) AS block")
    assignments_df = union_all(
        members.selectExpr("*", "true AS resident"),
        replicas_df.selectExpr("*", "false AS resident"),
    )
    assignments_df = aggregate(
        assignments_df, ["node", "label", "block"], resident="bool_or(resident)"
    )

    def find_block_edges(block: pa.Table) -> pa.Table:
        block = block.sort_by([("shared", "descending"), ("node", "descending")])
        edges = np.array(
            _SketchBlock(block, config).spanning_links(), np.int64
        ).reshape(-1, 2)
        return pa.table(
            {
                "one": block["label"].take(edges[:, 0]),
                "other": block["label"].take(edges[:, 1]),
            }
        )

    block_sketches_df = lookup_join(assignments_df, sketches_df, "node", "inner")
    return group_by_partition_id(block_sketches_df, "block", blocks).applyInArrow(
        find_block_edges, "one string, other string"
    )


class _SketchBlock:
    """The sketches processed by one task. Two texts are compared only while they are in different clusters."""

    def __init__(self, block: pa.Table, config: SimilarityConfig):
        self.similarity = config
        self.bands = (
            block["bands"].combine_chunks().flatten().to_numpy().reshape(len(block), -1)
        )
        self.resident = block["resident"].to_numpy()
        self.classes = (
            block["label"]
            .combine_chunks()
            .dictionary_encode()
            .indices.to_numpy()
            .copy()
        )
        self.lengths = block["length"].to_numpy().astype(np.int64)
        self.starts = lengths_to_offsets(self.lengths)[:-1]
        shingles = np.frombuffer(b"".join(block["shingles"].to_pylist()), np.uint64)
        vocabulary, self.shingles = np.unique(shingles, return_inverse=True)
        self.weights = np.frombuffer(b"".join(block["weights"].to_pylist()), np.float32)
        self.totals = np.add.reduceat(self.weights, self.starts, dtype=np.float64)
        self.shared = self.totals * block["shared"].to_numpy()
        self.spread = np.zeros(len(vocabulary), np.float32)
        self.links = []

    def spanning_links(self) -> list[tuple[int, int]]:
        """Return spanning edges that connect all similar row pairs that share a band and include a non-replica."""
        for band, keys in enumerate(self.bands.T):
            order = np.argsort(keys, kind="stable")
            starts = run_starts(keys[order])
            labels = self.classes[order]
            is_mixed = np.minimum.reduceat(labels, starts) < np.maximum.reduceat(
                labels, starts
            )
            for start, stop in zip(
                starts[is_mixed], np.append(starts[1:], len(order))[is_mixed]
            ):
                self._settle(order[start:stop], band)
        return self.links

    def _settle(self, bucket: np.ndarray, band: int) -> None:
        hub, candidates = bucket[0], bucket[1:]
        self._compare(hub, candidates, band)
        labels, cluster_sizes = count_values(self.classes[candidates])
        in_largest_cluster = self.classes[candidates] == labels[cluster_sizes.argmax()]
        queue = np.concatenate(
            [candidates[~in_largest_cluster], candidates[in_largest_cluster]]
        )
        for i in range(len(candidates) - cluster_sizes.max()):
            self._compare(queue[i], queue[i + 1 :], band)

    def _compare(self, text: int, candidates: np.ndarray, band: int) -> None:
        """Merge the cluster of `text` with those of similar `candidates`, comparing in batches of increasing size."""
        candidates = candidates[
            (self.classes[candidates] != self.classes[text])
            & (self.resident[candidates] | self.resident[text])
        ]
        shares_earlier_band = (
            self.bands[candidates, :band] == self.bands[text, :band]
        ).any(axis=1)
        candidates = candidates[
            ~shares_earlier_band
            & self._enough(
                text, candidates, np.minimum(self.shared[candidates], self.shared[text])
            )
        ]
        batch_size = 8
        while len(candidates):
            batch = candidates[:batch_size]
            candidates = candidates[batch_size:]
            batch_size = batch_size * 4
            for match in batch[
                self._enough(text, batch, self._common_weight(text, batch))
            ]:
                if self.classes[match] != self.classes[text]:
                    self.classes[self.classes == self.classes[match]] = self.classes[
                        text
                    ]
                    self.links.append((text, match))
            candidates = candidates[self.classes[candidates] != self.classes[text]]

    def _enough(
        self, text: int, candidates: np.ndarray, intersection: np.ndarray
    ) -> np.ndarray:
        return self.similarity.reached(
            intersection, self.totals[text] + self.totals[candidates] - intersection
        )

    def _common_weight(self, text: int, candidates: np.ndarray) -> np.ndarray:
        text_slice = slice(self.starts[text], self.starts[text] + self.lengths[text])
        shingle_indices = span_indices(
            self.starts[candidates], self.lengths[candidates]
        )
        self.spread[self.shingles[text_slice]] = self.weights[text_slice]
        min_weights = np.minimum(
            self.spread[self.shingles[shingle_indices]], self.weights[shingle_indices]
        )
        self.spread[self.shingles[text_slice]] = 0
        return np.add.reduceat(
            min_weights,
            lengths_to_offsets(self.lengths[candidates])[:-1],
            dtype=np.float64,
        )

"""Tests that near-duplicate clusters match the connected components of the pairwise similarity graph."""

import itertools
import math
import random
import statistics
from collections import Counter

import numpy as np
import pytest

from carelake.llm import linking
from carelake.llm.arrays import mix64
from carelake.llm.near_duplicates import drop_near_duplicates, near_duplicate_clusters
from carelake.llm.weighted_minhash import SimilarityConfig, band_keys
from tests.llm.support import (
    documents,
    generate_text,
    replace_random_words,
    with_conflicting_columns,
)
from tests.support import create_df, rows


def reference_clusters(texts: list[str]) -> list[int]:
    def extract_shingles(text):
        words = text.lower().split()
        return [
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        ]

    def compute_tfidf(text):
        shingles = extract_shingles(text)
        adjusted_freq = {shingle: doc_freq[shingle] for shingle in shingles}
        median = statistics.median_high(doc_freq[shingle] for shingle in shingles)
        for is_rare, run in itertools.groupby(
            shingles, lambda shingle: 2 * doc_freq[shingle] <= median
        ):
            if is_rare:
                adjusted_freq |= dict.fromkeys(itertools.islice(run, 10), median)
        idf = {
            shingle: 1
            + math.log((1 + len(distinct_texts)) / (1 + adjusted_freq[shingle]))
            for shingle in shingles
        }
        return Counter(
            {
                shingle: (1 + math.log(tf)) * idf[shingle]
                for shingle, tf in Counter(shingles).items()
            }
        )

    distinct_texts = set(texts)
    doc_freq = Counter(
        shingle for text in distinct_texts for shingle in set(extract_shingles(text))
    )
    vectors = [compute_tfidf(text) for text in texts]
    labels = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if (
            labels[a] != labels[b]
            and (vectors[a] & vectors[b]).total()
            >= 0.8 * (vectors[a] | vectors[b]).total()
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    shingles = mix64(np.arange(1, 61, dtype=np.uint64))
    weights_a, weights_b = (
        rng.gamma(1.0, 4.0, 60).astype(np.float32) for _ in range(2)
    )
    config = SimilarityConfig(bands=5000, rows_per_band=1)
    keys = band_keys(
        np.tile(shingles, 3),
        np.concatenate([weights_a, weights_b, 0.8 * weights_a]),
        np.full(3, 60),
        config,
    )
    jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert (keys[0] == keys[1]).mean() == pytest.approx(jaccard, abs=0.025)
    assert (keys[0] == keys[2]).mean() == pytest.approx(0.8, abs=0.025)


@pytest.mark.parametrize("tile_shingles", [linking.TILE_SHINGLES, 300])
def test_clusters_match_reference(spark, monkeypatch, tile_shingles):
    monkeypatch.setattr(linking, "TILE_SHINGLES", tile_shingles)
    rng = random.Random(2)
    base_text = generate_text(rng, 150)
    edit_chain = [generate_text(rng, 150)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    large_cluster = [
        replace_random_words(rng, base_text, rng.randint(0, 3)) for _ in range(80)
    ]
    # The outliers share LSH buckets with the large cluster, but each is similar only to its own edited copy.
    outliers = [replace_random_words(rng, base_text, 5) for _ in range(20)]
    outlier_copies = [
        replace_random_words(rng, text, rng.randint(1, 3)) for text in outliers
    ]
    texts = [
        *edit_chain,
        *large_cluster,
        *outliers,
        *outlier_copies,
        base_text.upper(),
        *(generate_text(rng, 80) for _ in range(60)),
    ]
    rng.shuffle(texts)

    actual = rows(near_duplicate_clusters(documents(spark, texts)))
    labels = reference_clusters(texts)
    assert actual == [
        (doc_id, label, labels.count(label), doc_id != label)
        for doc_id, label in enumerate(labels)
    ]


def test_links_pairs_that_share_only_an_oversized_bucket(spark, monkeypatch):
    monkeypatch.setattr(linking, "TILE_SHINGLES", 100)

    def make_sketch(node, first_shingle, shared_fraction):
        shingles = np.arange(first_shingle, first_shingle + 20, dtype=np.uint64)
        return (
            node,
            shared_fraction,
            20,
            [7],
            shingles.tobytes(),
            np.ones(20, np.float32).tobytes(),
        )

    large_cluster = [make_sketch(f"crowd{index:02}", 0, 1.0) for index in range(30)]
    pairs = [
        make_sketch(f"pair{index}{side}", 100 * index + side, 0.95)
        for index in range(1, 9)
        for side in (0, 1)
    ]
    schema = "node string, shared double, length int, bands array<long>, shingles binary, weights binary"
    actual = dict(
        rows(
            linking.cluster_sketches(
                create_df(spark, schema, large_cluster + pairs), SimilarityConfig()
            )
        )
    )
    assert actual == {f"crowd{n:02}": "crowd00" for n in range(1, 30)} | {
        f"pair{n}1": f"pair{n}0" for n in range(1, 9)
    }


@pytest.mark.parametrize("copies", [3, 400])
def test_detects_edited_copies_regardless_of_cluster_size(spark, copies):
    rng = random.Random(5)
    segments = [generate_text(rng, 50) for _ in range(4)]
    edited_texts = [
        " ".join(replace_random_words(rng, segment, 1) for segment in segments)
        for _ in range(copies)
    ]
    texts = [
        " ".join(segments),
        *edited_texts,
        *(generate_text(rng, 200) for _ in range(50)),
    ]
    actual = rows(
        near_duplicate_clusters(documents(spark, texts)), "doc_id", "class_id"
    )
    assert actual == [
        (doc_id, 0 if doc_id <= copies else doc_id) for doc_id in range(len(texts))
    ]


def test_shared_boilerplate_does_not_cause_false_positives(spark):
    rng = random.Random(3)
    boilerplate = generate_text(rng, 200)
    clusters_df = near_duplicate_clusters(
        documents(spark, [f"{boilerplate} {generate_text(rng, 15)}" for _ in range(60)])
    )
    assert clusters_df.filter("is_duplicate").isEmpty()


def test_handles_edge_case_rows(spark):
    rng = random.Random(4)
    long_text = generate_text(rng, 150_000)
    data = [
        (1, None),
        (2, ""),
        (3, " "),
        (4, "two words"),
        (5, "Two  WORDS"),
        (6, "two others"),
        (7, long_text),
        (8, replace_random_words(rng, long_text, 100)),
        (9, f"{long_text[:20_000]} {generate_text(rng, 5000)}"),
        (10, "said twice"),
        (10, "said twice"),
        (None, "said twice"),
        (None, "no id"),
        (4, "same id"),
    ]
    df = with_conflicting_columns(
        create_df(spark, "doc_id long, text string", data), "class_id"
    )
    assert rows(near_duplicate_clusters(df), "doc_id", "class_id", "is_duplicate") == [
        (None, None, False),
        (None, 10, True),
        (1, 1, False),
        (2, 1, True),
        (3, 3, False),
        (4, 4, False),
        (4, 4, False),
        (5, 4, True),
        (6, 6, False),
        (7, 7, False),
        (8, 7, True),
        (9, 9, False),
        (10, 10, False),
        (10, 10, False),
    ]
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert rows(deduplicated_df, "doc_id", "key") == [
        (doc_id, "key") for doc_id in (None, 1, 3, 4, 4, 6, 7, 9, 10)
    ]


def test_handles_empty_input(spark):
    assert rows(near_duplicate_clusters(documents(spark, []))) == []

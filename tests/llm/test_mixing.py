"""Tests for source mixing against reference targets computed by iteratively redistributing excess allocation."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carelake.llm.mixing import mix_sources, plan_mix
from tests.llm.support import assert_native_plan, with_conflicting_columns
from tests.support import create_df, rows

SIZED_DOCS_SCHEMA = "doc_id long, source string, size long"


def reference_targets(
    sizes: dict, weights: dict, total: float, max_copies: int = 3
) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        size_per_weight = (total - sum(capped.values())) / (
            sum(weights[source] for source in uncapped) or 1
        )
        newly_capped = {
            s: max_copies * sizes[s]
            for s in uncapped
            if size_per_weight * weights[s] > max_copies * sizes[s]
        }
        if not newly_capped:
            return capped | {
                source: size_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


@pytest.mark.parametrize("share", [0.2, 1.0, 5.0])
def test_each_source_is_within_one_document_of_target(spark, share):
    rng = random.Random(10)
    counts = {"B": 8, "a": 1500, "b": 300, "c": 40, "é": 200, "": 5, None: 100}
    sources = [source for source, count in counts.items() for _ in range(count)]
    data = [
        (doc_id, source, int(rng.lognormvariate(4, 1)))
        for doc_id, source in enumerate(sources)
    ]
    plan_df = plan_mix(
        create_df(spark, SIZED_DOCS_SCHEMA, data),
        (5, 2, 1),
        size=F.col("size"),
        share=share,
    )
    plan_rows = plan_df.collect()

    sizes = {
        source: sum(size for _, doc_source, size in data if doc_source == source)
        for source in counts
    }
    weights = dict(zip(["", "B", "a", "b", "c", "é", None], [5, 2, 1, 5, 2, 1, 5]))
    for source, target in reference_targets(
        sizes, weights, share * sum(sizes.values())
    ).items():
        source_rows = [row for row in plan_rows if row.source == source]
        sampling_rate = target / sizes[source]
        assert len(source_rows) == counts[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert all(
            abs(row.copies - sampling_rate) < 1 and row.copies <= 3
            for row in source_rows
        )
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - sampling_rate * len(source_rows)
            )
            < 1
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )
    assert_native_plan(plan_df)


def test_targets_match_reference_for_many_sources(spark):
    rng = random.Random(11)
    sizes = {
        f"{rng.choice('aZéＡ😀')}{index}": int(rng.lognormvariate(3, 3))
        for index in range(3000)
    }
    sorted_sources = [*sorted(sizes), None]
    sizes[None] = 50
    weights = {
        source: (5, 0.1, 0, 1)[rank % 4] for rank, source in enumerate(sorted_sources)
    }
    data = [
        (doc_id, source, size) for doc_id, (source, size) in enumerate(sizes.items())
    ]
    plan_df = plan_mix(
        create_df(spark, SIZED_DOCS_SCHEMA, data),
        (5, 0.1, 0, 1),
        size=F.col("size"),
        share=0.5,
    )
    expected = reference_targets(sizes, weights, 0.5 * sum(sizes.values()))
    assert dict(plan_df.select("source", "target").collect()) == pytest.approx(expected)


def test_sample_depends_on_seed_but_not_partitioning(spark, configure):
    df = spark.range(600).selectExpr(
        "id AS doc_id", "string(id % 3) AS source", "'same size' AS text"
    )
    baseline = rows(mix_sources(df, {"0": 1, "1": 4}))
    configure({"spark.sql.shuffle.partitions": "3"})
    assert rows(mix_sources(df.repartition(5), {"0": 1, "1": 4})) == baseline
    assert rows(mix_sources(df, {"0": 1, "1": 4}, seed=1)) != baseline
    assert Counter(source for _, source, _ in baseline) == {"0": 120, "1": 480}


def test_handles_edge_case_rows(spark):
    data = [
        (1, "void", None),
        (2, "void", " \n"),
        (None, None, "a b"),
        *[(3, "twice", "a")] * 2,
    ]
    data.append((4, "z", "w " * 10**5))
    df = with_conflicting_columns(
        create_df(spark, "doc_id long, source string, text string", data),
        "copies",
        "offset",
    )
    plan_df = plan_mix(df, {"void": 1, None: 1, "twice": 1})
    assert rows(plan_df, "doc_id", "size", "target", "copies", "offset") == [
        (None, 2, 6.0, 3, "offset"),
        (1, 0, 0.0, 0, "offset"),
        (2, 0, 0.0, 0, "offset"),
        (3, 1, 6.0, 3, "offset"),
        (3, 1, 6.0, 3, "offset"),
        (4, 10**5, 0.0, 0, "offset"),
    ]
    mixed_df = mix_sources(df, {"twice": 1})
    assert (
        mixed_df.columns == df.columns
        and rows(mixed_df, "doc_id", "copies") == [(3, "copies")] * 6
    )
    assert rows(mix_sources(df.limit(0), (1,))) == []


@pytest.mark.parametrize(
    ("weights", "share"), [((1, -1), 1), ((), 1), ({"a": float("nan")}, 1), ((1,), -1)]
)
def test_rejects_invalid_weights_and_shares(spark, weights, share):
    with pytest.raises(ValueError):
        plan_mix(
            create_df(spark, SIZED_DOCS_SCHEMA, []),
            weights,
            size=F.col("size"),
            share=share,
        )

"""Test sketch estimates and PageRank against exact reference results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from carelake.analytics import queries, sketches
from tests.brute_force import reference_pagerank
from tests.support import get_dataset_path, get_reference_rows, rows, run_duckdb_sql


@pytest.fixture(scope="module", params=["awkward", "sf0.1"])
def data_dir(request, archive):
    return archive if request.param == "awkward" else get_dataset_path(request.param)


@pytest.fixture(scope="module")
def encounters(data_dir):
    return get_reference_rows("silver_encounters", data_dir)


def test_distinct_patient_rollups_are_within_error_bounds(spark, data_dir, encounters):
    patient_ids = defaultdict(list)
    for row in encounters:
        for period in (f"{row['start_ts']:%Y-%m}", f"{row['start_ts']:%Y}", "all"):
            patient_ids[row["encounter_class"], period].append(row["patient_id"])

    estimates = rows(queries.approx_unique_patients(spark, data_dir))
    assert {
        (encounter_class, period): n for encounter_class, period, n, _ in estimates
    } == {key: len(ids) for key, ids in patient_ids.items()}
    for encounter_class, period, _, estimate in estimates:
        assert estimate == pytest.approx(
            len(set(patient_ids[encounter_class, period])), rel=0.05, abs=2
        )


def test_claim_quantiles_are_observed_values_within_rank_error(
    spark, data_dir, encounters
):
    claim_costs = defaultdict(list)
    for row in encounters:
        if row["total_claim_cost"] is not None:
            claim_costs[row["start_ts"].year, row["encounter_class"]].append(
                row["total_claim_cost"]
            )

    estimates = rows(queries.approx_claim_quantiles(spark, data_dir))
    assert len(estimates) == 3 * len(claim_costs)
    for year, encounter_class, percentile, n, estimate in estimates:
        sorted_costs = sorted(claim_costs[year, encounter_class])
        ranks = range(
            bisect_left(sorted_costs, estimate) + 1,
            bisect_right(sorted_costs, estimate) + 1,
        )
        assert n == len(sorted_costs)
        assert min(abs(rank - n * percentile / 100) for rank in ranks) <= 0.002 * n + 1


def test_finds_heavy_hitters_in_raw_encounters(spark, data_dir):
    table = run_duckdb_sql(
        "SELECT patient, provider, organization, payer FROM raw_encounters", data_dir
    )
    counts = Counter(
        item for row in table.to_pylist() for item in row.items() if item[1] is not None
    )
    heavy_hitters = rows(queries.approx_busiest_keys(spark, data_dir))
    assert {key for key, n in counts.items() if n >= 0.005 * len(table)} <= {
        row[:2] for row in heavy_hitters
    }
    for column, value, estimate, total in heavy_hitters:
        assert total == len(table) and counts[column, value] >= 0.004 * total
        assert abs(estimate - counts[column, value]) <= 0.001 * total


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_size(spark):
    key_expr = """CASE WHEN id % 1000 < 5 THEN 'just enough' WHEN id % 1000 < 8 THEN 'too few'
                  WHEN id % 1000 >= 300 THEN string(id) END AS key"""
    ((_, value, estimate, total),) = rows(
        sketches.approx_busiest_keys(spark.range(10**6).selectExpr(key_expr), ["key"])
    )
    assert (value, total) == ("just enough", 10**6)
    assert estimate == pytest.approx(5000, abs=500)


def test_provider_ranks_match_reference_pagerank(spark, archive):
    visits = sorted(
        (row["patient_id"], row["start_ts"], row["encounter_id"], row["provider_id"])
        for row in get_reference_rows("silver_encounters", archive)
        if row["provider_id"] is not None
    )
    edges = [
        (a[3], b[3], 1) for a, b in pairwise(visits) if a[0] == b[0] and a[3] != b[3]
    ]
    scores = reference_pagerank(
        [*edges, *((visit[3], None, 1) for visit in visits)], iterations=20
    )
    out_degree = Counter(edge[0] for edge in edges)
    in_degree = Counter(edge[1] for edge in edges)
    assert rows(queries.provider_flow_rank(spark, archive)) == [
        (
            provider,
            in_degree[provider],
            out_degree[provider],
            pytest.approx(score, rel=1e-11),
        )
        for provider, score in sorted(scores.items())
    ]

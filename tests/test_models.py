"""Tests for model holdout accuracy, data leakage and edge-case inputs."""

from datetime import date

import numpy as np
import pytest

from carelake.definitions import build_definition_sql
from carelake.models import queries
from carelake.models.claim_cost import claim_excess
from carelake.models.forecast import utilization_forecast
from carelake.models.readmission_risk import predict_readmission_risk
from carelake.models.segments import UTILIZATION_FEATURES, patient_segments
from carelake.plans.warehouse import DerivedWarehouse
from carelake.sources.scratch import materialize
from tests.support import (
    get_dataset_path,
    create_df,
    get_physical_plan,
    rows,
    run_duckdb_sql,
)

CUTOFF = date(2024, 1, 1)


@pytest.fixture(scope="module")
def large_fact():
    return run_duckdb_sql(
        build_definition_sql("gold_fact_encounters"), get_dataset_path("sf0.1")
    ).to_pandas()


@pytest.fixture(scope="module")
def awkward_fact(spark, archive):
    return materialize(DerivedWarehouse(spark, archive).gold("fact_encounters"))


@pytest.fixture
def no_patients(spark):
    return create_df(spark, "patient_id string, birth_date date, gender string", [])


def test_readmission_risk_meets_holdout_auc_and_calibration_thresholds(
    spark, large_fact
):
    scored_pdf = (
        queries.readmission_risk_model(spark, get_dataset_path("sf0.1"))
        .toArrow()
        .to_pandas()
    )
    holdout_pdf = large_fact[
        (large_fact.encounter_class == "inpatient") & (large_fact.stop_ts >= "2024")
    ]
    assert sorted(scored_pdf.encounter_id) == sorted(holdout_pdf.encounter_id)

    is_readmitted = scored_pdf.readmitted_30d == 1
    roc_auc = (
        scored_pdf.risk.rank()[is_readmitted].mean() - (is_readmitted.sum() + 1) / 2
    ) / (~is_readmitted).sum()
    assert roc_auc >= 0.6
    assert scored_pdf.risk.mean() == pytest.approx(is_readmitted.mean(), abs=0.06)


def test_readmission_risk_does_not_leak_holdout_labels(awkward_fact, no_patients):
    flipped_label_expr = "IF(stop_ts >= TIMESTAMP '2024-01-01 00:00:00Z', 1 - readmitted_30d, readmitted_30d)"
    perturbed_df = awkward_fact.selectExpr(
        "* EXCEPT (readmitted_30d)", f"{flipped_label_expr} AS readmitted_30d"
    )
    risks = dict(
        rows(
            predict_readmission_risk(awkward_fact, no_patients, CUTOFF),
            "encounter_id",
            "risk",
        )
    )
    assert risks and all(0 < risk < 1 for risk in risks.values())
    assert dict(
        rows(
            predict_readmission_risk(perturbed_df, no_patients, CUTOFF),
            "encounter_id",
            "risk",
        )
    ) == pytest.approx(risks)


def test_readmission_risk_defaults_to_half_without_training_data(
    awkward_fact, no_patients
):
    assert set(
        rows(
            predict_readmission_risk(awkward_fact, no_patients, date(1990, 1, 1)),
            "risk",
        )
    ) == {(0.5,)}


def test_claim_cost_model_outperforms_class_median_baseline(spark, large_fact):
    scored_pdf = (
        queries.claim_cost_model(spark, get_dataset_path("sf0.1"))
        .toArrow()
        .to_pandas()
        .fillna({"encounter_class": ""})
    )
    claims_pdf = large_fact[large_fact.total_claim_cost >= 0].fillna(
        {"encounter_class": ""}
    )
    train_pdf = claims_pdf[claims_pdf.start_ts < "2024"]
    assert len(scored_pdf) == len(claims_pdf) - len(train_pdf)

    medians = scored_pdf.encounter_class.map(
        train_pdf.groupby("encounter_class").total_claim_cost.median()
    )
    baseline_mae = (
        (
            scored_pdf.total_claim_cost
            - medians.fillna(train_pdf.total_claim_cost.median())
        )
        .abs()
        .mean()
    )
    assert scored_pdf.excess.abs().mean() <= 0.9 * baseline_mae


@pytest.mark.parametrize("cutoff", [CUTOFF, date(1990, 1, 1)])
def test_claim_cost_model_handles_edge_cases_without_target_leakage(
    awkward_fact, cutoff
):
    inflated_cost_expr = f"IF(start_ts >= TIMESTAMP '{cutoff} 00:00:00Z', 9, 1) * total_claim_cost AS total_claim_cost"
    perturbed_df = awkward_fact.selectExpr(
        "* EXCEPT (total_claim_cost)", inflated_cost_expr
    )
    expected = rows(claim_excess(awkward_fact, cutoff), "encounter_id", "expected_cost")
    assert expected and all(0 <= cost < float("inf") for _, cost in expected)
    assert (
        rows(claim_excess(perturbed_df, cutoff), "encounter_id", "expected_cost")
        == expected
    )


@pytest.mark.parametrize("name", ["sf0.01", "sf0.1"])
def test_segments_form_compact_non_empty_clusters(spark, name):
    patients_pdf = (
        queries.patient_segments(spark, get_dataset_path(name)).toArrow().to_pandas()
    )
    log_features = np.log1p(patients_pdf[list(UTILIZATION_FEATURES)])
    z_scores = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = z_scores.groupby(patients_pdf.segment).mean()
    assert list(centroids.index) == list(range(6))

    sq_distances = ((z_scores.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    )
    assert (
        sq_distances[np.arange(len(z_scores)), patients_pdf.segment].sum()
        <= 0.3 * (z_scores**2).to_numpy().sum()
    )
    assert (sq_distances.argmin(axis=1) == patients_pdf.segment).mean() >= 0.9


@pytest.mark.parametrize(
    "costs, segments",
    [([], []), ([None, -5.0], [0, 0]), ([900.0, None, 900.0, -5.0], [1, 0, 1, 0])],
)
def test_patients_with_identical_features_share_segment_in_small_datasets(
    spark, costs, segments
):
    encounters = [(f"p{i}", None, cost) for i, cost in enumerate(costs)]
    fact_df = create_df(
        spark,
        "patient_id string, encounter_class string, total_claim_cost double",
        encounters,
    )
    assert [
        segment
        for _, segment in rows(patient_segments(fact_df), "patient_id", "segment")
    ] == segments


def test_forecast_outperforms_prior_year_mean_baseline(spark, large_fact):
    forecast_pdf = (
        queries.utilization_forecast(spark, get_dataset_path("sf0.1"))
        .toArrow()
        .to_pandas()
    )
    yearly_counts = large_fact.groupby(
        [large_fact.start_ts.dt.year, "encounter_class"]
    ).size()
    actual_totals = forecast_pdf.groupby("encounter_class").actual_encounters.sum()
    assert (
        len(forecast_pdf) == 72
        and (actual_totals == yearly_counts[2025][actual_totals.index]).all()
    )

    baseline_error = (
        (
            forecast_pdf.actual_encounters
            - forecast_pdf.encounter_class.map(yearly_counts[2024] / 12)
        )
        .abs()
        .sum()
    )
    assert (
        forecast_pdf.actual_encounters - forecast_pdf.forecast_encounters
    ).abs().sum() <= 0.85 * baseline_error


def test_forecast_extrapolates_growth_and_ignores_future_data(spark):
    history = [
        (f"{year}-03", "growing", int(80 * 1.5 ** (year - 2021)))
        for year in range(2021, 2025)
    ]
    history += [("2024-03", "young", 12), ("2024-03", None, 999)]
    future = [("2025-03", "growing", 9999), ("2026-01", "unseen", 9999)]

    def forecast_by_class(counts):
        monthly_df = create_df(
            spark, "month string, encounter_class string, encounters long", counts
        )
        forecast_df = utilization_forecast(
            monthly_df, 2025, ["growing", "unseen", "young"]
        )
        return (
            forecast_df.toArrow()
            .to_pandas()
            .groupby("encounter_class")
            .forecast_encounters.sum()
            .to_dict()
        )

    assert forecast_by_class(history) == pytest.approx(
        {"growing": 405, "unseen": 0, "young": 12}
    )
    assert forecast_by_class(history + future) == pytest.approx(
        forecast_by_class(history)
    )


def test_forecast_uses_full_history(spark):
    monthly_df = create_df(
        spark,
        "month string, encounter_class string, encounters long",
        [("2012-03", "old", 8192)],
    )
    assert rows(
        utilization_forecast(monthly_df, 2025, ["old"]), "sum(forecast_encounters)"
    ) == [(pytest.approx(2),)]


@pytest.mark.parametrize(
    "name",
    [
        "readmission_risk_model",
        "claim_cost_model",
        "patient_segments",
        "utilization_forecast",
    ],
)
def test_model_plans_contain_no_cross_joins(spark, archive, name):
    plan = get_physical_plan(getattr(queries, name)(spark, archive))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan


def test_claim_cost_model_uses_single_broadcast_join(spark, archive):
    plan = get_physical_plan(queries.claim_cost_model(spark, archive))
    assert plan.count("Join") == plan.count("BroadcastHashJoin") == 1

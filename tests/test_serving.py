"""Tests for reports, measures, the KPI document and its narrative summary."""

import json
from datetime import date
from pathlib import Path

import pytest

from carelake.schemas import STAR_SCHEMAS
from carelake.serving import kpi, reports, summary_log
from carelake.serving.measures import (
    MEASURES,
    compute_measure_subtotals,
    compute_measures,
)
from carelake.serving.narrative import RuleBasedNarrator
from carelake.serving.queries import exec_summary_narrative
from carelake.serving.year_over_year import cost_yoy_pct
from carelake.sources.deliveries import read_archived_summaries
from tests.support import at, get_reference_rows, create_df, collect_ordered, rows


def create_gold_df(spark, table_name, records):
    return create_df(spark, STAR_SCHEMAS[table_name].toDDL(), records)


@pytest.fixture
def star(spark):
    schema = """patient_id string, encounter_class string, year int, total_claim_cost double, payer_coverage double,
                 length_of_stay_days double, readmitted_30d int"""
    return create_df(
        spark,
        schema,
        [
            ("a", "inpatient", 2020, 100.0, 50.0, 2.0, 1),
            ("a", "inpatient", 2020, None, None, None, 0),
            ("b", "wellness", 2020, 20.0, 10.0, 9.0, 0),
            ("b", "emergency", None, 0.0, 0.0, 9.0, 0),
        ],
    )


def test_computes_all_measures(star):
    assert rows(compute_measures(star)) == [
        (4, 2, 2.0, 120.0, 30.0, 0.5, 2, 1, 0.5, 2.0, 1, 0.25)
    ]


def test_measures_are_null_for_empty_input(star):
    assert rows(compute_measures(star, where="false")) == [(None,) * len(MEASURES)]
    assert rows(compute_measure_subtotals(star.limit(0), ["year"])) == [
        ("total", None, *[None] * len(MEASURES))
    ]


def test_class_specific_measures_override_encounter_class_filter_context(star):
    names = [
        "total_encounters",
        "inpatient_discharges",
        "readmission_rate_30d",
        "er_encounters",
    ]
    assert rows(compute_measures(star, names, by=["year", "encounter_class"])) == [
        (None, "emergency", 1, None, None, 1),
        (2020, "inpatient", 2, 2, 0.5, None),
        (2020, "wellness", 1, 2, 0.0, None),
    ]
    assert rows(
        compute_measures(star, names, by=["encounter_class"], classes=["wellness"])
    ) == [("wellness", 1, 2, 0.0, 1)]


def test_measures_reject_encounter_class_filter_in_where(star):
    with pytest.raises(ValueError, match="classes"):
        compute_measures(star, where="encounter_class = 'wellness'")


def test_subtotals_recompute_distinct_patients_and_separate_null_periods_from_total(
    star,
):
    assert rows(compute_measure_subtotals(star, ["year"], ["unique_patients"])) == [
        ("total", None, 2),
        ("year", None, 1),
        ("year", 2020, 2),
    ]


def test_year_over_year_compares_to_previous_calendar_year(spark):
    costs = [
        (at(f"{year}-06-01"), cost)
        for year, cost in [(2018, 100.0), (2019, 150.0), (2021, 80.0)]
    ]
    claims_df = create_df(spark, "start_ts timestamp, total_claim_cost double", costs)
    assert rows(
        cost_yoy_pct(claims_df, ["year"], first_year=2019, last_year=2021),
        "period_start",
        "cost_yoy_pct",
    ) == [
        (date(2019, 1, 1), 0.5),
        (date(2020, 1, 1), -1.0),
        (date(2021, 1, 1), None),
    ]


def test_payers_sort_by_cost_descending_and_top_payer_ties_on_rounded_cost(spark):
    claims = [("1", 5.001), ("2", 5.0), ("3", None), ("4", -1.0), ("unknown", 99.0)]
    fact_df = create_df(spark, "payer_id string, total_claim_cost double", claims)
    payers_df = create_gold_df(
        spark, "dim_payer", [("1", "b"), ("2", "a"), ("3", "c"), ("4", None)]
    )
    assert collect_ordered(reports.cost_by_payer(fact_df, payers_df), "payer_name") == [
        ("b",),
        ("a",),
        (None,),
        ("c",),
    ]
    assert rows(reports.top_payer(fact_df, payers_df)) == [("a", 1, 5.0)]


def test_providers_are_grouped_by_name_before_discharge_threshold(spark):
    monthly_df = create_gold_df(
        spark, "agg_readmission_30d", [(key, None, 10, int(key), None) for key in "123"]
    )
    providers_df = create_df(
        spark,
        "provider_id string, provider_name string",
        [("1", "Lee"), ("2", "Lee"), ("3", "lee")],
    )
    assert rows(reports.provider_readmission_rates(monthly_df, providers_df)) == [
        ("Lee", 20, 0.15)
    ]


@pytest.mark.parametrize(
    "counts, rate", [([], 0.0), ([(32, 1)], 0.0312), ([(30, 2), (2, 1)], 0.0938)]
)
def test_overall_readmission_rate_rounds_half_to_even(spark, counts, rate):
    monthly_df = create_df(
        spark, "inpatient_discharges long, readmissions long", counts
    )
    assert rows(kpi.overall_readmission_rate(monthly_df)) == [(rate,)]


def test_kpi_document_is_single_json_object_with_explicit_nulls(spark, lake):
    monthly_rows = [
        ("2025-01", "a", 1, 1, 1.0, 1.0),
        ("2025-02", None, 2, 1, None, None),
    ]
    tables = [
        ("agg_utilization_monthly", monthly_rows),
        ("agg_cost_by_condition", []),
        ("agg_readmission_30d", []),
    ]
    kpi.write_kpi_document(
        lake,
        kpi.kpi_payload(
            *(create_gold_df(spark, name, records) for name, records in tables)
        ),
    )

    (json_path,) = Path(lake.path("serving", "kpi_document")).glob("*.json")
    assert json.loads(json_path.read_text()) == {
        "monthly_utilization": [
            dict(zip(STAR_SCHEMAS["agg_utilization_monthly"].names, row))
            for row in reversed(monthly_rows)
        ],
        "top_conditions_by_cost": [],
        "overall_30d_readmission_rate": 0.0,
    }


def document(monthly_rows, condition_rows=(), readmission_rate=0.0):
    return {
        "monthly_utilization": [
            dict(zip(STAR_SCHEMAS["agg_utilization_monthly"].names, row))
            for row in monthly_rows
        ],
        "top_conditions_by_cost": [
            dict(zip(STAR_SCHEMAS["agg_cost_by_condition"].names, row))
            for row in condition_rows
        ],
        "overall_30d_readmission_rate": readmission_rate,
    }


def test_narrative_reports_kpi_document_values():
    monthly_rows = [
        ("2025-02", "inpatient", 15, 9, 1200.0, 1.0),
        ("2025-01", "inpatient", 20, 9, 1000.0, 1.0),
    ]
    assert RuleBasedNarrator().write(
        document(monthly_rows, [("Flu", 3, 4, 900.0, 225.0)], 0.2)
    ).splitlines() == [
        "Trends",
        "- 2025-02 had 15 encounters, down 25.0% from 2025-01.",
        "- Claims for 2025-02 total 1,200.00, up 20.0% from 2025-01.",
        "- The costliest condition is Flu: 900.00 over 4 encounters of 3 patients.",
        "Risks",
        "- 20.00% of inpatient stays are followed by a readmission within 30 days, which calls for attention.",
        "- Claims rose most in inpatient care: by 200.00 from 2025-01 to 2025-02.",
        "Actions",
        "- Book a follow-up visit at every discharge.",
        "- Review the inpatient claims of 2025-02 for changes in volume, length of stay and price.",
    ]


@pytest.mark.parametrize(
    "months",
    [[], [("2025-02", None, 1, 1, None, None), ("2025-01", None, 1, 1, 0.0, None)]],
)
@pytest.mark.parametrize(
    "conditions", [[], [(None, 0, 1, 5.0, 5.0), ("two\nlines", 1, 1, None, None)]]
)
def test_narrative_has_three_trends_two_risks_and_two_actions_for_sparse_data(
    months, conditions
):
    lines = RuleBasedNarrator().write(document(months, conditions)).splitlines()
    assert [line[0] for line in lines] == list("T---R--A--")


def test_narrative_compares_only_listed_classes_when_prior_month_may_be_truncated():
    monthly_rows = [("2025-02", str(n), 3, 1, 3.0, 1.0) for n in range(20)]
    monthly_rows += [("2025-01", str(n), 2, 1, 2.0, 1.0) for n in range(4)]
    expected_trend = "- 2025-02 had 60 encounters, up 50.0% from 2025-01 in the classes listed for that month."
    assert (
        expected_trend in RuleBasedNarrator().write(document(monthly_rows)).splitlines()
    )


def test_narrative_labels_partial_totals():
    lines = (
        RuleBasedNarrator()
        .write(document([("2025-02", str(n), 1, 1, 10.0, 1.0) for n in range(24)]))
        .splitlines()
    )
    assert lines[1:3] == [
        "- The 24 classes listed for 2025-02, which may not be all, had 24 encounters.",
        "- Claims in those classes alone total 240.00.",
    ]


def test_narrative_is_appended_to_archived_summaries_as_latest_entry(spark, archive):
    *previous_entries, (_, model, summary) = rows(
        exec_summary_narrative(spark, archive)
    )
    assert previous_entries == rows(read_archived_summaries(spark, archive))
    (rate_row,) = get_reference_rows("overall_readmission_rate", archive)
    max_cost = max(
        row["total_cost"] for row in get_reference_rows("top_conditions", archive)
    )
    assert (
        model == "rule-based"
        and f"{rate_row['readmission_rate']:.2%}" in summary
        and f"{max_cost:,.2f}" in summary
    )


def test_summary_log_preserves_all_entries(lake):
    # Synthetic summaries; the last two tie on the latest timestamp.
    entries = [(at("2022-01-01"), "m", "x")] * 2 + [
        (at("2022-01-02"), "m", text) for text in ("b'\n${x}", "a")
    ]
    for entry in entries:
        summary_log.append_summary(lake, *entry)
    log_df = lake.read_table("gold", "exec_summary")
    assert rows(log_df) == sorted(entries)
    assert rows(summary_log.get_latest_summary(log_df)) == [
        (at("2022-01-02"), "b'\n${x}")
    ]
    assert rows(summary_log.get_latest_summary(log_df.limit(0))) == [(None, None)]

"""Tests for exact analytics queries and year-over-year dashboards, using hand-computed expected results."""

from datetime import date

import pytest

from carelake.analytics import queries
from carelake.serving.queries import dashboard_as_of, dashboard_matrix
from tests.support import DAY_2, at, encounter, rows, write_archive

# Patient p is readmitted after 5 days and again after 45; patient q is never readmitted.
STAYS = [
    encounter(
        "p1",
        "p",
        "2024-01-01",
        "2024-01-03",
        provider="a",
        payer="y",
        organization="o",
        total_claim_cost="10",
    ),
    encounter(
        "p2",
        "p",
        "2024-01-08",
        "2024-01-09",
        provider="b",
        payer="y",
        organization="o",
        total_claim_cost="20",
    ),
    encounter(
        "p3",
        "p",
        "2024-02-23",
        "2024-02-24",
        provider="b",
        organization="x",
        total_claim_cost="40",
    ),
    encounter(
        "q1",
        "q",
        "2024-01-02",
        "2024-01-03",
        provider="a",
        payer="y",
        organization="o",
        total_claim_cost="30",
    ),
]


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, *columns, **tables: rows(
        query(spark, write_archive(tmp_path, **tables)), *columns
    )


def make_diagnoses(**codes_by_patient):
    return [
        {"patient": patient, "code": code}
        for patient, codes in codes_by_patient.items()
        for code in codes
    ]


def test_readmission_pairs(run):
    assert run(queries.readmission_pairs, encounters=STAYS) == [
        ("p1", "p", "a", "p2", "b", 5)
    ]


def test_detects_hidden_readmission_under_different_patient_id(run):
    # The SSNs are synthetic.
    patients = [{"id": "q", "ssn": "999-1"}, {"id": "r", "ssn": "999-1"}]
    stays = [*STAYS, encounter("r1", "r", "2024-01-10", "2024-01-11")]
    assert run(queries.hidden_readmissions, patients=patients, encounters=stays) == [
        ("q1", "q", "q", "r1", "r", 7)
    ]


def test_readmission_windows_are_attributed_to_index_stay_payer(run):
    actual = run(
        queries.readmission_windows_by_payer,
        encounters=STAYS,
        payers=[{"id": "y", "payer_name": "Y"}],
    )
    assert actual == [
        *((None, days, 1, 0, 0.0, 0.0) for days in (7, 30, 60, 90)),
        *(("Y", days, 3, 1, 1 / 3, 20.0) for days in (7, 30)),
        *(("Y", days, 3, 2, 2 / 3, 60.0) for days in (60, 90)),
    ]


def test_stay_is_counted_once_per_condition_code(run):
    diagnoses = [
        {"patient": p, "encounter": stay, "code": "flu"}
        for p, stay in [("p", "p1"), ("?", "p1"), ("q", "q1")]
    ]
    assert run(
        queries.readmission_by_condition, encounters=STAYS, conditions=diagnoses
    ) == [("flu", 2, 1, 0.5, 2.0, 1.5)]


def test_episode_ends_at_first_stay_without_readmission(run):
    assert run(queries.readmission_chains, encounters=STAYS) == [
        ("p1", "p2", "p", at("2024-01-01"), at("2024-01-09"), 2, 30.0),
        ("p3", "p3", "p", at("2024-02-23"), at("2024-02-24"), 1, 40.0),
        ("q1", "q1", "q", at("2024-01-02"), at("2024-01-03"), 1, 30.0),
    ]


def test_expected_readmissions_are_adjusted_for_case_mix(run):
    patients = [{"id": "p", "gender": "F"}, {"id": "q", "gender": "M"}]
    assert run(
        queries.risk_adjusted_readmissions, encounters=STAYS, patients=patients
    ) == [
        ("o", 3, 1, pytest.approx(2 / 3), pytest.approx(1.5)),
        ("x", 1, 0, pytest.approx(1 / 3), 0.0),
    ]


def test_followup_is_first_routine_visit_at_or_after_discharge(run):
    visits = [
        encounter("at the stop", "p", "2024-01-03", kind="wellness"),
        encounter("not routine", "p", "2024-01-10", kind="emergency"),
        encounter("later", "p", "2024-01-12", kind="outpatient"),
    ]
    assert run(queries.post_discharge_followup, encounters=STAYS + visits) == [
        ("p1", "p", 1, "at the stop", 0),
        ("p2", "p", 0, "later", 3),
        ("p3", "p", 0, None, None),
        ("q1", "q", 0, None, None),
    ]


def test_daily_census_counts_occupied_beds_at_midnight(run):
    assert run(
        queries.inpatient_daily_census,
        encounters=[STAYS[0], STAYS[3], encounter("on", "r", "2024-01-01")],
    ) == [
        ("o", date(2024, 1, 1), 1, 0, 1),
        ("o", date(2024, 1, 2), 1, 0, 2),
        ("o", date(2024, 1, 3), 0, 2, 0),
    ]


def test_frequent_er_patients_require_four_visits_within_365_days(run):
    visits = [
        encounter(f"{patient} {day}", patient, day, kind="emergency")
        for patient, last_visit_date in [
            ("within", "2023-12-31"),
            ("a day over", "2024-01-01"),
        ]
        for day in ("2023-01-01", "2023-05-01", "2023-06-01", last_visit_date)
    ]
    fourth_visit_date = date(2023, 12, 31)
    assert run(queries.frequent_er_patients, encounters=visits) == [
        ("within", fourth_visit_date, 4, fourth_visit_date, 4)
    ]


def test_er_return_visit_must_be_within_72_hours_of_discharge(run):
    timestamps = ["2024-01-01 00:00:00", "2024-01-04 00:00:00", "2024-01-07 00:00:01"]
    visits = [
        encounter(ts, "p", ts, ts, "emergency", organization="o") for ts in timestamps
    ]
    assert run(queries.er_return_visits, encounters=visits) == [("o", 3, 1, 1 / 3)]


def test_cost_summary_includes_every_known_patient(run):
    actual = run(
        queries.patient_cost_summary,
        patients=[{"id": "p", "birthdate": "2000-01-01"}, {"id": "idle"}],
        encounters=[STAYS[0] | {"payer_coverage": "4"}, *STAYS[1:]],
        conditions=make_diagnoses(p="ab"),
        procedures=[{"patient": "p"}] * 3,
    )
    assert actual == [
        ("idle", "65+", 0, 0, 0, 0, 0.0, 0.0, None, 0, 0),
        ("p", "18-39", 3, 3, 0, 1, 70.0, 6.0, at("2024-02-23"), 2, 3),
    ]


def test_cost_concentration_assigns_two_patients_to_percentiles_50_and_100(run):
    assert run(queries.cost_concentration, encounters=STAYS) == [
        (50, 1, 70.0, 70.0, 0.7),
        (100, 1, 30.0, 30.0, 1.0),
    ]


def test_procedure_costs_are_aggregated_by_encounter_class(run):
    charges = [
        ("p1", "1"),
        ("p1", "2"),
        ("p2", "4"),
        ("q1", "9"),
        ("q1", None),
        ("unknown", "99"),
    ]
    procedures = [
        {"encounter": encounter_id, "code": "c", "base_cost": cost}
        for encounter_id, cost in charges
    ]
    assert run(
        queries.procedure_cost_by_class, encounters=STAYS, procedures=procedures
    ) == [("c", "inpatient", 5, 3, 2, 16.0, 3.0)]


def test_comorbidity_pairs_require_at_least_two_patients(run):
    actual = run(
        queries.comorbidity_pairs,
        conditions=make_diagnoses(p="ab", q="abc", r="a", s="d"),
    )
    assert actual == [("a", "b", 2, 3, 2, pytest.approx(4 / 3))]


def test_frequent_condition_sets_require_at_least_three_patients(run):
    actual = run(
        queries.frequent_condition_sets,
        conditions=make_diagnoses(p="abc", q="abc", r="ab", s="c"),
    )
    assert actual == [("a,b", 2, 3, 0.75)]


def test_recurring_condition_is_not_counted_as_new_case(run):
    episodes = [
        ("p", "2009-05-01", "2010-01-01"),
        ("p", "2024-12-31", None),
        ("q", "2025-01-01", "2025-01-02"),
    ]
    diagnoses = [
        {
            "patient": p,
            "encounter": start,
            "code": "a",
            "start_at": start,
            "stop_at": stop,
        }
        for p, start, stop in episodes
    ]
    assert run(queries.condition_prevalence_yearly, conditions=diagnoses) == [
        ("a", 2010, 1, 0),
        ("a", 2024, 1, 0),
        ("a", 2025, 2, 1),
    ]


def test_encounter_is_joined_to_address_as_of_start_time(run):
    patient_versions = [
        {"id": "p", "city": "old"},
        {"id": "p", "city": "new", "ingest_date": DAY_2},
    ]
    cases = [
        ("p", "2024-01-01"),
        ("p", "2025-01-31 23:59:59"),
        ("p", "2025-02-01"),
        ("unknown", "2025-02-01"),
    ]
    visits = [encounter(str(i), *case) for i, case in enumerate(cases)]
    columns = ("encounter_id", "match_kind", "city")
    actual = run(
        queries.encounter_address_as_of,
        *columns,
        patients=patient_versions,
        encounters=visits,
    )
    assert actual == [
        ("0", "earliest", "Old"),
        ("1", "valid", "Old"),
        ("2", "valid", "New"),
        ("3", "none", None),
    ]


def test_identity_clusters_link_transitively_and_ignore_placeholders(run):
    # The identity document numbers are synthetic.
    patients = [
        {"id": "a", "ssn": "999-1"},
        {"id": "b", "ssn": "999-1", "passport": "X7"},
        {"id": "c", "passport": "X7", "ssn": "000-0"},
        {"id": "d", "drivers": "X7", "ssn": "000-0"},
    ]
    actual = run(queries.patient_identity_clusters, patients=patients)
    assert actual == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]


def test_provider_with_inbound_patient_flow_ranks_higher(run):
    # With one transition from a to b, the scores converge to the solution of a = 0.075 + 0.425 b and a + b = 1.
    assert run(queries.provider_flow_rank, encounters=STAYS) == [
        ("a", 0, 1, pytest.approx(0.5 / 1.425)),
        ("b", 1, 0, pytest.approx(0.925 / 1.425)),
    ]


def test_continuity_of_care_is_probability_that_two_visits_share_a_provider(run):
    visits = [
        encounter(str(i), "p", "2024-01-01", kind="wellness", provider=provider)
        for i, provider in enumerate("bbba")
    ]
    assert run(queries.continuity_of_care, encounters=visits + STAYS) == [
        ("p", 4, 2, "b", 0.75, 0.5)
    ]


def test_member_months_span_birth_month_through_death_month(run):
    patients = [
        {"id": "baby", "gender": "F", "birthdate": "2025-11-30"},
        {"id": "teen", "birthdate": "1992-01-02", "deathdate": "2010-02-01"},
        {"id": "ageless", "gender": "F"},
    ]
    visits = [
        encounter("in the birth month", "baby", "2025-11-01", total_claim_cost="-5"),
        encounter("after death", "teen", "2010-03-01", kind="emergency"),
    ]
    assert run(
        queries.population_utilization_rates, patients=patients, encounters=visits
    ) == [
        ("2010-01", "0-17", None, 1, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
        ("2010-02", "18-39", None, 1, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
        ("2025-11", "0-17", "F", 1, 1, 1, 0, -5.0, -5.0, 12000.0, 0.0),
        ("2025-12", "0-17", "F", 1, 0, 0, 0, 0.0, 0.0, 0.0, 0.0),
    ]


def test_dashboard_matrix_aligns_prior_year_and_overrides_class_filter_for_class_specific_measures(
    run,
):
    visits = [
        encounter(
            "leap day", "p", "2024-02-29", kind="outpatient", total_claim_cost="100"
        ),
        encounter(
            "a year on", "p", "2025-02-01", kind="outpatient", total_claim_cost="150"
        ),
        encounter(
            "other class", "p", "2025-02-02", kind="emergency", total_claim_cost="1"
        ),
        encounter(
            "after the range",
            "p",
            "2025-08-21",
            kind="outpatient",
            total_claim_cost="1",
        ),
        encounter(
            "other patient", "q", "2025-02-01", kind="outpatient", total_claim_cost="1"
        ),
    ]
    columns = (
        "year",
        "grain",
        "total_claim_cost",
        "er_encounters",
        "prior_cost",
        "cost_yoy_pct",
    )
    assert run(
        dashboard_matrix,
        *columns,
        patients=[{"id": "p", "gender": "f"}],
        encounters=visits,
    ) == [
        (None, "total", 250.0, 1, 100.0, 1.5),
        *(
            (2024, grain, 100.0, None, None, None)
            for grain in ("class", "month", "year")
        ),
        *((2025, grain, 150.0, 1, 100.0, 0.5) for grain in ("class", "month", "year")),
    ]


def test_dashboard_ages_and_periods_are_relative_to_as_of_date(run):
    visits = [
        encounter("january", "p", "2024-01-15", total_claim_cost="10"),
        encounter(
            "on the day", "p", "2025-01-01", total_claim_cost="30", ingest_date=DAY_2
        ),
    ]
    columns = (
        "as_of",
        "age_group",
        "known_patients",
        "total_claim_cost",
        "prior_cost",
        "cost_yoy_pct",
    )
    assert run(
        dashboard_as_of,
        *columns,
        patients=[{"id": "p", "birthdate": "2007-01-20"}],
        encounters=visits,
    ) == [
        (date(2025, 1, 1), "0-17", 1, 10.0, None, None),
        (date(2025, 2, 1), "18-39", 1, 30.0, 10.0, 2.0),
    ]

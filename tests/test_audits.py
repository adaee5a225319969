"""Test each audit query on small inputs with hand-computed expected results."""

import pytest

from carelake.audit import queries
from tests.support import DAY_1, DAY_2, at, encounter, rows, write_archive

NEWER_LOAD = {"ingest_date": DAY_2}


@pytest.fixture
def run(spark, tmp_path):
    return lambda query, **tables: rows(query(spark, write_archive(tmp_path, **tables)))


def test_rejected_rows_report_first_matching_reason(run):
    raw_encounters = [
        *[encounter("doubled", "p", "2024-01-01")] * 2,
        encounter(None, None, "void"),
        encounter("orphan", None, "void"),
        encounter("voided", "p", "2024-01-01"),
        encounter("voided", "p", "void", **NEWER_LOAD),
    ]
    assert run(queries.encounter_rejects, encounters=raw_encounters) == [
        (None, None, "void", None, DAY_1, "missing_id"),
        ("doubled", "p", "2024-01-01", None, DAY_1, "superseded"),
        ("orphan", None, "void", None, DAY_1, "missing_patient"),
        ("voided", "p", "2024-01-01", None, DAY_1, "superseded"),
        ("voided", "p", "void", None, DAY_2, "bad_start"),
    ]


def test_load_reconciliation_accounts_for_every_row(run):
    first_load = [
        encounter("same", "p", "2024-01-01"),
        encounter("changed", "p", "2024-01-01"),
    ]
    second_load = [
        *[encounter("same", "p", "2024-01-01", **NEWER_LOAD)] * 2,
        encounter("changed", "q", "2024-01-01", **NEWER_LOAD),
        encounter("late", "p", "2024-12-31", **NEWER_LOAD),
        encounter("on time", "p", "2025-01-01", **NEWER_LOAD),
        encounter(None, "p", "2025-01-01", **NEWER_LOAD),
    ]
    assert run(queries.load_reconciliation, encounters=first_load + second_load) == [
        (DAY_1, 2, 0, 0, 2, 0, 0, 0),
        (DAY_2, 6, 1, 1, 2, 1, 1, 1),
    ]


def test_restates_both_months_on_date_change_and_ignores_unchanged_resend(run):
    raw_encounters = [
        encounter("moved", "p", "2024-01-01", total_claim_cost="10"),
        encounter("moved", "p", "2024-02-01", total_claim_cost="12", **NEWER_LOAD),
        *(
            encounter(
                "resent", "p", "2024-03-01", total_claim_cost="0.1", ingest_date=day
            )
            for day in (DAY_1, DAY_2)
        ),
    ]
    assert run(queries.utilization_restatement, encounters=raw_encounters) == [
        (DAY_1, "2024-01", "inpatient", 1, 10.0, 1, 10.0),
        (DAY_1, "2024-03", "inpatient", 1, 0.1, 1, 0.1),
        (DAY_2, "2024-01", "inpatient", 0, 0.0, -1, -10.0),
        (DAY_2, "2024-02", "inpatient", 1, 12.0, 1, 12.0),
    ]


def test_orphan_audit_flags_voided_encounter_references_but_not_null_keys(run):
    actual = run(
        queries.orphan_audit,
        patients=[{"id": "p"}],
        encounters=[
            encounter("e", "p", "2024-01-01", payer="unknown"),
            encounter("voided", "p", None),
        ],
        procedures=[
            {"patient": "p", "encounter": "e"},
            *[{"patient": "P", "encounter": "voided"}] * 2,
            {},
        ],
    )
    assert actual == [
        ("conditions", "encounter_id", 0, 0, 0, 0),
        ("conditions", "patient_id", 0, 0, 0, 0),
        ("encounters", "patient_id", 1, 0, 0, 0),
        ("encounters", "payer_id", 1, 0, 1, 1),
        ("encounters", "provider_id", 1, 1, 0, 0),
        ("procedures", "encounter_id", 4, 1, 2, 1),
        ("procedures", "patient_id", 4, 1, 2, 1),
    ]


def test_column_profile_flags_unparseable_but_not_null_or_long_amounts(run):
    costs = ["1.5", "1.5", "N/A", "N/A", None, "9" * 30]
    profile = {
        row[:2]: row[2:]
        for row in run(
            queries.raw_column_profile, procedures=[{"base_cost": c} for c in costs]
        )
    }
    assert profile["procedures", "base_cost"] == (6, 1, 3, 30, 2)
    assert profile["procedures", "code"] == (6, 6, 0, None, None)


def test_address_changes_ignore_case_differences_and_new_patients(run):
    first_load = [
        {"id": patient_id, "city": "salem", "zip": "1"}
        for patient_id in ("mover", "shouter")
    ]
    second_load = [
        {"id": "mover", "city": "lynn", "zip": "2", **NEWER_LOAD},
        {"id": "shouter", "city": "SALEM", "zip": "1", **NEWER_LOAD},
        {"id": "new", "city": "lynn", **NEWER_LOAD},
    ]
    assert run(queries.patient_address_changes, patients=first_load + second_load) == [
        ("mover", "Salem", None, "1", at("2025-01-01"), "Lynn", None, "2")
    ]


def test_death_without_address_change_leaves_patient_version_stale(run):
    raw_patients = [
        *(
            {"id": patient_id, "city": "a", "income": "1"}
            for patient_id in ("died", "moved and died")
        ),
        {
            "id": "died",
            "city": "a",
            "income": "2",
            "deathdate": "2025-01-15",
            **NEWER_LOAD,
        },
        {"id": "moved and died", "city": "b", "deathdate": "2025-01-15", **NEWER_LOAD},
    ]
    assert run(queries.stale_patient_attributes, patients=raw_patients) == [
        ("died", "death_date,income", at("2025-01-01"), DAY_2, True)
    ]


def test_claim_reconciliation_counts_resent_procedures_once(run):
    claims = [
        encounter(
            key, "p", "2024-01-01", base_encounter_cost="0.1", total_claim_cost="0.5"
        )
        for key in "ab"
    ]
    raw_procedures = [
        {"encounter": "a", "base_cost": "0.2", "ingest_date": day}
        for day in (DAY_1, DAY_2, DAY_2)
    ]
    assert run(
        queries.claim_procedure_reconciliation,
        encounters=claims,
        procedures=raw_procedures,
    ) == [("b", "inpatient", 0.5, 0.1, 0, 0.0, 0.4)]


def test_detects_overlap_with_enclosing_or_open_ended_stay(run):
    stays = [
        encounter("long", "p", "2024-01-01", "2024-01-10"),
        encounter("inside", "p", "2024-01-03", "2024-01-04"),
        encounter("just after", "p", "2024-01-10", "2024-01-11"),
        encounter("running", "q", "2024-01-01"),
        encounter("during", "q", "2024-01-03", "2024-01-04"),
    ]
    assert run(queries.overlapping_stays, encounters=stays) == [
        ("during", "q", at("2024-01-03"), "running", None, True),
        ("inside", "p", at("2024-01-03"), "long", 7, False),
    ]


def test_lifetime_includes_birth_and_death_dates(run):
    start_times = ["1999-12-30", "2000-01-01", "2020-01-01 23:00:00", "2020-01-04"]
    actual = run(
        queries.encounters_outside_lifetime,
        patients=[{"id": "p", "birthdate": "2000-01-01", "deathdate": "2020-01-01"}],
        encounters=[
            encounter(str(i), "p", start) for i, start in enumerate(start_times)
        ],
    )
    assert actual == [
        ("0", "p", at("1999-12-30"), "before_birth", 2),
        ("3", "p", at("2020-01-04"), "after_death", 3),
    ]

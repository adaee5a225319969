"""Synthetic source data with many edge cases: ties, nulls, duplicates, skewed keys and malformed strings.

All names and identity document numbers are fictitious.
"""

import random
from datetime import date, timedelta

import pyarrow.parquet as pq

from tests.support import write_archive

LOAD_DATES = [date(2024, 1, 2), date(2024, 9, 2), date(2025, 6, 15), date(2026, 1, 1)]
ANCHOR_DATES = [
    date(2009, 12, 20),
    date(2023, 12, 10),
    date(2024, 2, 10),
    date(2025, 2, 10),
    date(2030, 12, 15),
]
BLANKS = [None, None, None, ""]
TIME_SUFFIXES = [
    "",
    "T00:00:00Z",
    " 12:00:00",
    "T12:07:12Z",
    "T23:30:00-05:00",
    "T00:30:00.750+02:00",
]
AMOUNTS = [
    "0",
    "0.10",
    "0.20",
    "-0.30",
    "1.005",
    "2.675",
    " 100 ",
    "+7.5",
    "250000.49",
    "$12.50",
    "12,50",
    "N/A",
]
CLASSES = ["inpatient"] * 4 + [
    "INPATIENT",
    "inpatient ",
    "emergency",
    "Emergency",
    "outpatient",
    "urgentcare",
]
TEXTS = [
    "plain",
    "Plain",
    ' say "ah", twice ',
    "two\nlines",
    "back\\slash",
    "Éclair",
    "\uffee",
    "😷",
]
BIRTH_DATES = [
    "2008-02-29",
    "2008-01-01",
    "2008-01-02",
    "1961-01-01",
    "1986-01-02",
    "2027-05-05",
    "2023-02-30",
]


def _generate_tables(rng: random.Random) -> dict[str, list[dict]]:
    def make_id_sampler(prefix, cardinality):
        return (
            lambda: f"{prefix}{0 if rng.random() < 1 / 3 else rng.randrange(cardinality)}"
        )

    def make_sampler(values):
        return lambda: rng.choice(values)

    def sample_date():
        return str(
            rng.choice(ANCHOR_DATES)
            + timedelta(rng.choice([0, 0, 1, 2, 15, 30, 31, 32, 61]))
        )

    def sample_timestamp():
        return (
            "03/14/2021"
            if rng.random() < 0.03
            else sample_date() + rng.choice(TIME_SUFFIXES)
        )

    def generate_rows(num_rows, load_dates=LOAD_DATES, **samplers):
        rows = []
        for _ in range(num_rows):
            row = {
                name: rng.choice(BLANKS) if rng.random() < 0.08 else sampler()
                for name, sampler in samplers.items()
            }
            row["ingest_date"] = rng.choice(load_dates)
            if rows and rng.random() < 0.3:
                changed_columns = rng.sample(sorted(row), rng.choice([0, 1, 2]))
                row = {
                    **rng.choice(rows),
                    **{name: row[name] for name in changed_columns},
                }
            rows.append(row)
        return rows

    sample_amount = make_sampler(AMOUNTS)
    sample_text = make_sampler(TEXTS)
    sample_document_number = make_sampler(
        ["unknown", "000-00"] * 200 + [f"D{n}" for n in range(1, 60)]
    )
    return {
        "encounters": generate_rows(
            1500,
            id=make_id_sampler("e", 900),
            patient=make_id_sampler("p", 45),
            provider=make_id_sampler("d", 9),
            payer=make_id_sampler("y", 5),
            organization=make_id_sampler("o", 3),
            start_at=sample_timestamp,
            stop_at=sample_timestamp,
            encounterclass=make_sampler(CLASSES),
            description=sample_text,
            base_encounter_cost=sample_amount,
            total_claim_cost=sample_amount,
            payer_coverage=sample_amount,
            reasondescription=sample_text,
        ),
        "patients": generate_rows(
            220,
            id=make_id_sampler("p", 40),
            birthdate=make_sampler(BIRTH_DATES),
            deathdate=make_sampler([None, None, "2026-02-28", " 2020-06-01 "]),
            ssn=sample_document_number,
            drivers=sample_document_number,
            passport=sample_document_number,
            first_name=sample_text,
            last_name=sample_text,
            gender=make_sampler(["f", "F", "m"]),
            race=make_sampler(["a", "A"]),
            city=make_sampler(["port d'été", "PORT D'ÉTÉ", " port  d'été", "X"]),
            state=make_sampler(["ma", "MA", "01", None]),
            zip=make_sampler(["01", "01", None]),
            income=sample_amount,
        ),
        "conditions": generate_rows(
            400,
            patient=make_id_sampler("p", 60),
            encounter=make_id_sampler("e", 300),
            code=make_id_sampler("0", 9),
            description=sample_text,
            start_at=sample_date,
            stop_at=sample_date,
        ),
        "procedures": generate_rows(
            600,
            patient=make_id_sampler("p", 45),
            encounter=make_id_sampler("e", 300),
            code=make_id_sampler("0", 4),
            description=sample_text,
            base_cost=sample_amount,
        ),
        "providers": generate_rows(
            30,
            LOAD_DATES[:2],
            id=make_id_sampler("d", 8),
            provider_name=make_sampler(TEXTS[:3]),
            speciality=sample_text,
        ),
        "payers": generate_rows(
            15,
            LOAD_DATES[:2],
            id=make_id_sampler("y", 4),
            payer_name=make_sampler(TEXTS[:2]),
        ),
    }


def write_edge_case_archive(output_dir, seed: int, base: str) -> str:
    """Copy the archive at `base` to `output_dir`, adding edge-case rows to every source table."""
    tables = {
        name: rows + pq.read_table(f"{base}/raw_{name}.parquet").to_pylist()
        for name, rows in _generate_tables(random.Random(seed)).items()
    }
    return write_archive(
        output_dir, pq.read_table(f"{base}/exec_summary.parquet").to_pylist(), **tables
    )

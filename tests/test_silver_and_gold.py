"""Tests for silver cleaning and gold modelling rules, using hand-computed expected results."""

from collections import Counter
from datetime import date
from hashlib import sha256

import pytest

from carelake.plans import gold, silver
from carelake.plans.incremental import FactChanges
from carelake.plans.warehouse import DerivedWarehouse
from carelake.schemas import GOLD_SCHEMAS, SILVER_SCHEMAS, SOURCE_TABLES
from tests.support import DAY_2, delivered, encounter, create_df, rows


def create_clean_encounters_df(spark, *records):
    return silver.clean_encounters(delivered(spark, "encounters", list(records)))


def test_derived_tables_match_declared_schemas(spark, archive):
    warehouse = DerivedWarehouse(spark, archive)
    for table in SOURCE_TABLES:
        assert (
            warehouse.silver(table).schema.simpleString()
            == SILVER_SCHEMAS[table].simpleString()
        )
    for table, schema in GOLD_SCHEMAS.items():
        assert warehouse.gold(table).schema.simpleString() == schema.simpleString()


def test_encounter_is_dropped_when_latest_version_is_invalid(spark):
    result_df = create_clean_encounters_df(
        spark,
        encounter("voided", "p", "2024-01-01"),
        encounter("voided", "p", "void", ingest_date=DAY_2),
        encounter("repaired", None, "2024-01-01"),
        encounter("repaired", "p", "2024-01-01", ingest_date=DAY_2),
        encounter(None, "p", "2024-01-01"),
    )
    assert rows(result_df, "encounter_id") == [("repaired",)]


def test_deduplication_breaks_ties_by_string_order_not_numeric_order(spark):
    duplicates = [
        encounter("e", "p", "2024-01-01", total_claim_cost=cost)
        for cost in ("100", "9", None)
    ]
    assert rows(create_clean_encounters_df(spark, *duplicates), "total_claim_cost") == [
        (9.0,)
    ]


def test_column_pruning_does_not_change_deduplication_result(spark):
    duplicates = [
        encounter("e", "p", "2024-01-01", kind="wellness", payer="a", reasoncode="z"),
        encounter("e", "p", "2024-01-01", kind="emergency", payer="b", reasoncode="a"),
    ]
    pruned_df = silver.clean_encounter_fields(
        delivered(spark, "encounters", duplicates), ["encounter_class"]
    )
    assert rows(pruned_df, "encounter_class") == [("emergency",)]


def test_encounters_failing_quality_checks_are_flagged_and_retained(spark):
    result_df = create_clean_encounters_df(
        spark,
        encounter("both", "p", "2024-01-02", "2024-01-01", total_claim_cost="-1"),
        encounter("unknown", "p", "2024-01-02", total_claim_cost="x"),
    )
    assert rows(result_df, "dq_negative_cost", "dq_stop_before_start") == [
        (None, None),
        (True, True),
    ]
    assert rows(silver.dq_summary(result_df)) == [(2, 1, 1)]
    assert rows(silver.dq_summary(create_clean_encounters_df(spark))) == [
        (0, None, None)
    ]


def test_extreme_claim_costs_are_flagged_and_summed_without_overflow(spark):
    costs = {"2024-01-01": "-1" + "0" * 22, "2024-02-01": "1" + "0" * 39}
    result_df = create_clean_encounters_df(
        spark,
        *(
            encounter(day, "p", day, total_claim_cost=cost)
            for day, cost in costs.items()
        ),
    )
    assert rows(result_df, "total_claim_cost", "dq_negative_cost") == [
        (-1e22, True),
        (1e39, False),
    ]
    assert rows(
        gold.agg_utilization_monthly(gold.fact_encounters(result_df)), "total_cost"
    ) == [(-1e22,), (1e39,)]


@pytest.mark.parametrize("seconds", ["id DIV 2", "0"])
def test_skewed_patient_stays_on_same_day_or_timestamp_are_spread_across_partitions(
    spark, configure, seconds
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    stays_df = spark.range(100_000).selectExpr(
        "format_string('e%06d', id) AS encounter_id",
        "'unknown' AS patient_id",
        "'inpatient' AS encounter_class",
        f"timestamp_seconds({seconds}) AS start_ts",
        "timestamp_seconds(IF(id % 3 = 0, 999999, 0)) AS stop_ts",
    )
    flagged_rows = rows(
        gold.flag_readmitted_stays(stays_df),
        "encounter_id",
        "readmitted_30d",
        "spark_partition_id()",
    )
    assert [flag for _, flag, _ in flagged_rows] == [
        int(n % 3 > 0) for n in range(99_999)
    ] + [0]
    assert (
        max(Counter(partition_id for *_, partition_id in flagged_rows).values())
        < 100_000 / 3
    )


def test_clean_patients_removes_direct_identifiers(spark):
    # All personal identifiers are synthetic.
    identifiers = {
        "first_name": "Zoë",
        "last_name": "Doe",
        "ssn": "999-1",
        "passport": "X9",
        "address": "1 Way",
    }
    patients_df = silver.clean_patients(
        delivered(spark, "patients", [{"id": "a", **identifiers}, {"id": "b"}, {}])
    )
    assert rows(patients_df, "patient_id", "name_hash") == [
        ("a", sha256("Zoë Doe".encode()).hexdigest()),
        ("b", sha256(b"").hexdigest()),
    ]
    assert not set(identifiers.values()) & set(rows(patients_df)[0])


def test_age_group_boundaries(spark):
    expected = {
        "2004-01-02": (17, "0-17"),
        "2004-01-01": (18, "18-39"),
        "1982-01-02": (39, "18-39"),
        "1982-01-01": (40, "40-64"),
        "1957-01-02": (64, "40-64"),
        "1957-01-01": (65, "65+"),
        "2023-01-01": (-1, "0-17"),
        "unknown": (None, "65+"),
    }
    history_df = silver.patient_history(
        delivered(
            spark, "patients", [{"id": dob, "birthdate": dob} for dob in expected]
        )
    )
    patient_rows = rows(
        gold.dim_patient(history_df, date(2022, 1, 1)), "patient_id", "age", "age_group"
    )
    assert {dob: (age, age_group) for dob, age, age_group in patient_rows} == expected


def test_only_next_inpatient_stay_can_be_a_readmission(spark):
    cases = [
        (1, encounter("back after 30 days", "a", "2020-01-01", "2020-01-05")),
        (0, encounter("not a stay", "a", "2020-01-10", "2020-01-10", "emergency")),
        (0, encounter("back after 31 days", "a", "2020-02-04", "2020-02-06")),
        (0, encounter("never back", "a", "2020-03-08", "2020-03-09")),
        (0, encounter("hidden by an overlap", "b", "2020-01-01", "2020-01-10")),
        (0, encounter("still running", "b", "2020-01-08")),
        (
            1,
            encounter(
                "overlap on the stop day", "b", "2020-01-15", "2020-01-16 18:00:00"
            ),
        ),
        (0, encounter("last", "b", "2020-01-16 09:00:00", "2020-01-17")),
        (1, encounter("tie 1", "c", "2020-01-01", "2020-01-01")),
        (0, encounter("tie 2", "c", "2020-01-01", "2020-01-01")),
        (0, encounter("no class", "c", "2020-01-02", "2020-01-02", None)),
    ]
    fact_df = gold.fact_encounters(
        create_clean_encounters_df(spark, *(row for _, row in cases))
    )
    assert dict(rows(fact_df, "encounter_id", "readmitted_30d")) == {
        row["id"]: flag for flag, row in cases
    }


def test_length_of_stay_truncates_to_seconds_and_rounds_half_away_from_zero(spark):
    expected = {"12:07:12": 0.01, "12:07:11.999": 0.0, "11:52:48": -0.01}
    stays = [
        encounter(stop, "p", "2020-01-01 12:00:00.9", f"2020-01-01 {stop}")
        for stop in expected
    ]
    assert (
        dict(
            rows(
                gold.with_length_of_stay(create_clean_encounters_df(spark, *stays)),
                "encounter_id",
                "length_of_stay_days",
            )
        )
        == expected
    )


def test_two_codes_with_same_description_count_claim_twice(spark):
    diagnoses = [
        {"patient": "p", "encounter": "e", "code": code, "description": "flu"}
        for code in "12"
    ]
    conditions_df = silver.clean_conditions(
        delivered(spark, "conditions", [*diagnoses, {"description": "orphan"}])
    )
    fact_df = create_df(
        spark, "encounter_id string, total_claim_cost double", [("e", 100.0)]
    )
    assert rows(gold.agg_cost_by_condition(conditions_df, fact_df)) == [
        ("flu", 1, 1, 200.0, 100.0)
    ]


def test_incremental_fact_upsert_matches_full_rebuild(spark, lake):
    initial_rows = [
        encounter("a1", "a", "2024-01-01", "2024-01-02"),
        encounter("moved", "a", "2024-01-10", "2024-01-11"),
        encounter("b1", "b", "2024-01-01", "2024-01-02"),
        encounter("c1", "c", "2024-01-01", "2024-01-02"),
        encounter("voided", "c", "2024-01-05", "2024-01-06"),
        encounter("resent", "d", "2024-01-01", "2024-01-02"),
    ]
    new_rows = [
        encounter("moved", "b", "2024-01-10", "2024-01-11", ingest_date=DAY_2),
        encounter("voided", "c", None, ingest_date=DAY_2),
        encounter("resent", "d", "2024-01-01", "2024-01-02", ingest_date=DAY_2),
        encounter("new", "d", "2024-01-03", kind="wellness", ingest_date=DAY_2),
    ]
    fact_table = lake.table("gold", "fact_encounters")
    batch_df = delivered(spark, "encounters", new_rows)
    fact_table.replace(
        gold.fact_encounters(create_clean_encounters_df(spark, *initial_rows))
    )

    changes = FactChanges.of(fact_table, batch_df)
    changes.apply()
    assert rows(
        changes.report(),
        "encounter_id",
        "change",
        "old_readmitted_30d",
        "new_readmitted_30d",
    ) == [
        ("a1", "update", 1, 0),
        ("b1", "update", 0, 1),
        ("c1", "update", 1, 0),
        ("moved", "update", 0, 0),
        ("new", "insert", None, 0),
        ("voided", "delete", 0, None),
    ]
    assert FactChanges.of(fact_table, batch_df).report().isEmpty()
    assert rows(fact_table.read()) == rows(
        gold.fact_encounters(
            create_clean_encounters_df(spark, *initial_rows, *new_rows)
        )
    )

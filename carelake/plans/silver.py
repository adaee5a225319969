"""Silver layer: parse raw string records into typed tables, deduplicated by key.

The *latest record* for a key comes from its most recent load. If that load was ingested more than once, the
last ingestion takes precedence. Remaining ties are broken by the greatest string value, column by column,
so results are deterministic regardless of row order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from carelake.functions.dates import utc_midnight
from carelake.functions.parsing import parse_amount, parse_date, parse_time
from carelake.operators.dedup import latest_per_key
from carelake.operators.grouping import aggregate
from carelake.operators.history import to_observations, scd2_build_history
from carelake.operators.quality import add_quality_flags, pseudonymize, drop_null_rows
from carelake.schemas import SOURCE_COLUMNS

# A change in any of these columns creates a new SCD2 version of the patient.
TRACKED_ADDRESS_COLUMNS = ("city", "state", "zip")
IDENTITY_DOCUMENT_COLUMNS = ("ssn", "drivers", "passport")

REQUIRED_ENCOUNTER_FIELDS = ("encounter_id", "patient_id", "start_ts")
ENCOUNTER_QUALITY_RULES = {
    "dq_negative_cost": "total_claim_cost < 0",
    "dq_stop_before_start": "stop_ts < start_ts",
}
# Maps each silver field to its SQL expression. Must have one entry per source column, in source order.
ENCOUNTER_FIELDS = {
    "encounter_id": "id",
    "patient_id": "patient",
    "provider_id": "provider",
    "payer_id": "payer",
    "organization_id": "organization",
    "start_ts": parse_time("start_at"),
    "stop_ts": parse_time("stop_at"),
    "encounter_class": "lower(encounterclass)",
    "encounter_code": "code",
    "encounter_desc": "description",
    "base_cost": parse_amount("base_encounter_cost"),
    "total_claim_cost": parse_amount("total_claim_cost"),
    "payer_coverage": parse_amount("payer_coverage"),
    "reason_code": "reasoncode",
    "reason_desc": "reasondescription",
}


def get_load_order_columns(delivered: DataFrame) -> list[str]:
    """Return the columns that order records by load recency. Only bronze rows have `_ingest_ts`."""
    return [
        column
        for column in ("ingest_date", "_ingest_ts")
        if column in delivered.columns
    ]


def get_latest_records(
    delivered: DataFrame, keys: Sequence[str] = ("id",), few_repeats: bool = False
) -> DataFrame:
    """Return the latest raw record for each key, without parsing it."""
    return latest_per_key(
        delivered, keys, get_load_order_columns(delivered), few_repeats
    )


def parse_encounters(
    rows: DataFrame, fields: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse the given silver fields from raw encounters, passing through the columns in `keep`."""
    return rows.selectExpr(
        *(f"{ENCOUNTER_FIELDS[name]} AS {name}" for name in fields), *keep
    )


def validate_encounters(deduplicated: DataFrame) -> DataFrame:
    """Parse encounters already deduplicated by id, drop rows missing required fields and add quality flags."""
    complete_rows = drop_null_rows(
        parse_encounters(deduplicated, list(ENCOUNTER_FIELDS)),
        REQUIRED_ENCOUNTER_FIELDS,
    )
    return add_quality_flags(complete_rows, ENCOUNTER_QUALITY_RULES)


def clean_encounters(delivered: DataFrame) -> DataFrame:
    """Build silver encounters. Validation runs after deduplication, so an invalid update drops the encounter."""
    return validate_encounters(
        get_latest_records(drop_null_rows(delivered, ["id"]), few_repeats=True)
    )


def prune_raw_columns(delivered: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Drop the raw encounter columns after the last one needed for `fields`.

    These columns could only break ties between rows that already match on every requested field.
    """
    last_index = max(map(list(ENCOUNTER_FIELDS).index, fields))
    return delivered.drop(*SOURCE_COLUMNS["encounters"][last_index + 1 :])


def clean_encounter_fields(delivered: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Return the `clean_encounters` rows with only the required and requested fields, reducing shuffle size."""
    selected_fields = list(dict.fromkeys([*REQUIRED_ENCOUNTER_FIELDS, *fields]))
    deduplicated = get_latest_records(
        drop_null_rows(prune_raw_columns(delivered, selected_fields), ["id"])
    )
    return drop_null_rows(
        parse_encounters(deduplicated, selected_fields), REQUIRED_ENCOUNTER_FIELDS
    )


def dq_summary(encounters: DataFrame) -> DataFrame:
    """Return one row with the silver encounter count and a count per data quality flag.

    A flag's count is null if its rule could not be evaluated for any row.
    """
    return aggregate(
        encounters,
        [],
        rows="count(*)",
        **{
            f"{flag.removeprefix('dq_')}_rows": f"sum(CAST({flag} AS INT))"
            for flag in ENCOUNTER_QUALITY_RULES
        },
    )


def _parse_patients(rows: DataFrame) -> DataFrame:
    return pseudonymize(
        rows, ["first_name", "last_name"], ["address", *IDENTITY_DOCUMENT_COLUMNS]
    ).selectExpr(
        "id AS patient_id",
        f"{parse_date('birthdate')} AS birth_date",
        f"{parse_date('deathdate')} AS death_date",
        "name_hash",
        "upper(gender) AS gender",
        "race",
        "ethnicity",
        "marital",
        "initcap(city) AS city",
        "upper(state) AS state",
        "county",
        "zip",
        *(
            f"{parse_amount(name)} AS {name}"
            for name in ("income", "healthcare_expenses", "healthcare_coverage")
        ),
        "ingest_date",
    )


def clean_patients(delivered: DataFrame) -> DataFrame:
    """Parse each patient's latest record, hashing the name and dropping street address and identity documents."""
    return _parse_patients(get_latest_records(drop_null_rows(delivered, ["id"]))).drop(
        "ingest_date"
    )


def build_patient_observations(delivered: DataFrame) -> DataFrame:
    """Build one cleaned observation per patient and load, timestamped at midnight UTC on the load date."""
    patients_per_load = _parse_patients(
        get_latest_records(drop_null_rows(delivered, ["id"]), ["id", "ingest_date"])
    )
    return to_observations(
        patients_per_load, TRACKED_ADDRESS_COLUMNS, utc_midnight("ingest_date")
    ).drop("ingest_date")


def patient_history(delivered: DataFrame) -> DataFrame:
    """Build the SCD2 address history in a single pass, equivalent to merging each load in order."""
    return scd2_build_history(build_patient_observations(delivered), "patient_id")


def clean_conditions(delivered: DataFrame) -> DataFrame:
    """Deduplicate conditions by patient, encounter and code, then parse them. Key matching is null-safe."""
    return get_latest_records(
        delivered, ["patient", "encounter", "code"], few_repeats=True
    ).selectExpr(
        "patient AS patient_id",
        "encounter AS encounter_id",
        "code AS snomed_code",
        "description AS condition_desc",
        f"{parse_date('start_at')} AS start_date",
        f"{parse_date('stop_at')} AS stop_date",
    )


def clean_providers(delivered: DataFrame) -> DataFrame:
    """Return the latest record for each provider, with values unchanged."""
    return get_latest_records(delivered).selectExpr(
        "id AS provider_id",
        "organization AS organization_id",
        "provider_name",
        "speciality AS specialty",
        "city",
        "state",
    )


def clean_payers(delivered: DataFrame) -> DataFrame:
    """Return the latest name for each payer."""
    return get_latest_records(delivered).selectExpr("id AS payer_id", "payer_name")


def clean_procedures(delivered: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse all procedure records without deduplication.

    Procedures have no key, so a repeated procedure cannot be distinguished from a duplicate record.
    """
    return delivered.selectExpr(
        "patient AS patient_id",
        "encounter AS encounter_id",
        "code AS procedure_code",
        "description AS procedure_desc",
        f"{parse_amount('base_cost')} AS base_cost",
        *keep,
    )


# Cleaning functions for the silver tables that are fully rebuilt from all loads on every run.
CLEANERS = {
    "encounters": clean_encounters,
    "conditions": clean_conditions,
    "providers": clean_providers,
    "payers": clean_payers,
    "procedures": clean_procedures,
}

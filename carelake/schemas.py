"""Schema definitions for the raw, silver and gold tables."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

STRING = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


# The string columns of each source table. Order matters: it determines tie-breaking during deduplication.
SOURCE_COLUMNS = {
    "patients": (
        "id birthdate deathdate ssn drivers passport first_name last_name gender race ethnicity marital "
        "address city state county zip income healthcare_expenses healthcare_coverage"
    ).split(),
    "encounters": (
        "id patient provider payer organization start_at stop_at encounterclass code description "
        "base_encounter_cost total_claim_cost payer_coverage reasoncode reasondescription"
    ).split(),
    "conditions": "patient encounter code description start_at stop_at".split(),
    "providers": "id organization provider_name speciality city state".split(),
    "payers": "id payer_name".split(),
    "procedures": "patient encounter code description base_cost".split(),
}
SOURCE_TABLES = tuple(SOURCE_COLUMNS)

# A raw row consists of the source columns plus its load date.
RAW_SCHEMAS = {
    table: record(**dict.fromkeys(columns, STRING), ingest_date=DATE)
    for table, columns in SOURCE_COLUMNS.items()
}

SILVER_SCHEMAS = {
    "patients": record(
        patient_id=STRING,
        birth_date=DATE,
        death_date=DATE,
        name_hash=STRING,
        gender=STRING,
        race=STRING,
        ethnicity=STRING,
        marital=STRING,
        city=STRING,
        state=STRING,
        county=STRING,
        zip=STRING,
        income=DOUBLE,
        healthcare_expenses=DOUBLE,
        healthcare_coverage=DOUBLE,
        row_hash=STRING,
        effective_from=TIMESTAMP,
        effective_to=TIMESTAMP,
        is_current=BOOLEAN,
    ),
    "encounters": record(
        encounter_id=STRING,
        patient_id=STRING,
        provider_id=STRING,
        payer_id=STRING,
        organization_id=STRING,
        start_ts=TIMESTAMP,
        stop_ts=TIMESTAMP,
        encounter_class=STRING,
        encounter_code=STRING,
        encounter_desc=STRING,
        base_cost=DOUBLE,
        total_claim_cost=DOUBLE,
        payer_coverage=DOUBLE,
        reason_code=STRING,
        reason_desc=STRING,
        dq_negative_cost=BOOLEAN,
        dq_stop_before_start=BOOLEAN,
    ),
    "conditions": record(
        patient_id=STRING,
        encounter_id=STRING,
        snomed_code=STRING,
        condition_desc=STRING,
        start_date=DATE,
        stop_date=DATE,
    ),
    "providers": record(
        provider_id=STRING,
        organization_id=STRING,
        provider_name=STRING,
        specialty=STRING,
        city=STRING,
        state=STRING,
    ),
    "payers": record(payer_id=STRING, payer_name=STRING),
    "procedures": record(
        patient_id=STRING,
        encounter_id=STRING,
        procedure_code=STRING,
        procedure_desc=STRING,
        base_cost=DOUBLE,
    ),
    "dq_summary": record(
        rows=LONG, negative_cost_rows=LONG, stop_before_start_rows=LONG
    ),
}

# The star schema: gold tables that are overwritten on every refresh.
STAR_SCHEMAS = {
    "dim_date": record(
        date_key=INT,
        date=DATE,
        year=INT,
        quarter=INT,
        month=INT,
        month_name=STRING,
        weekday=STRING,
    ),
    "dim_patient": record(
        patient_id=STRING,
        gender=STRING,
        race=STRING,
        ethnicity=STRING,
        city=STRING,
        state=STRING,
        age=LONG,
        age_group=STRING,
        income=DOUBLE,
        is_deceased=BOOLEAN,
    ),
    "dim_provider": SILVER_SCHEMAS["providers"],
    "dim_payer": SILVER_SCHEMAS["payers"],
    "fact_encounters": record(
        encounter_id=STRING,
        patient_id=STRING,
        provider_id=STRING,
        payer_id=STRING,
        organization_id=STRING,
        encounter_class=STRING,
        start_ts=TIMESTAMP,
        stop_ts=TIMESTAMP,
        start_date_key=INT,
        length_of_stay_days=DOUBLE,
        base_cost=DOUBLE,
        total_claim_cost=DOUBLE,
        payer_coverage=DOUBLE,
        patient_out_of_pocket=DOUBLE,
        reason_desc=STRING,
        readmitted_30d=INT,
    ),
    "agg_readmission_30d": record(
        provider_id=STRING,
        discharge_month=STRING,
        inpatient_discharges=LONG,
        readmissions=LONG,
        readmission_rate=DOUBLE,
    ),
    "agg_cost_by_condition": record(
        condition_desc=STRING,
        patients=LONG,
        encounters=LONG,
        total_cost=DOUBLE,
        avg_cost_per_encounter=DOUBLE,
    ),
    "agg_utilization_monthly": record(
        month=STRING,
        encounter_class=STRING,
        encounters=LONG,
        patients=LONG,
        total_cost=DOUBLE,
        avg_los_days=DOUBLE,
    ),
}

SUMMARY_LOG_SCHEMA = record(generated_at=TIMESTAMP, model=STRING, summary=STRING)
GOLD_SCHEMAS = {**STAR_SCHEMAS, "exec_summary": SUMMARY_LOG_SCHEMA}

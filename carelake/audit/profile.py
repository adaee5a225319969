"""Column-level profiling of raw source data."""

from pyspark.sql import DataFrame

from carelake.functions.parsing import parse_amount, parse_date, parse_time
from carelake.functions.text import is_in
from carelake.operators.grouping import aggregate, create_literal_df
from carelake.operators.joins import union_all
from carelake.schemas import SOURCE_COLUMNS
from carelake.sources.deliveries import RawTables

# Source columns that are cast to non-string types during cleaning, grouped by parser.
TYPED_COLUMNS = {
    parse_time: ("encounters.start_at", "encounters.stop_at"),
    parse_date: (
        "conditions.start_at",
        "conditions.stop_at",
        "patients.birthdate",
        "patients.deathdate",
    ),
    parse_amount: (
        "encounters.base_encounter_cost",
        "encounters.total_claim_cost",
        "encounters.payer_coverage",
        "patients.income",
        "patients.healthcare_expenses",
        "patients.healthcare_coverage",
        "procedures.base_cost",
    ),
}


def raw_column_profile(raw_tables: RawTables) -> DataFrame:
    """Return the row, null, exact distinct and unparseable counts and the maximum length of each source column.

    Each table is scanned once. Values are partially aggregated before the shuffle, and each distinct value is
    parsed only once.
    """

    def unpivot_table(table: str) -> DataFrame:
        columns = SOURCE_COLUMNS[table]
        stack_args = ", ".join(f"'{table}.{column}', {column}" for column in columns)
        return raw_tables[table].selectExpr(
            f"stack({len(columns)}, {stack_args}) AS (field, text)"
        )

    value_counts = aggregate(
        union_all(*map(unpivot_table, raw_tables)), ["field", "text"], copies="count(*)"
    )
    zero_counts = [
        (f"{table}.{column}", 0)
        for table in raw_tables
        for column in SOURCE_COLUMNS[table]
    ]
    all_fields = create_literal_df(
        value_counts.sparkSession, ["field", "copies"], zero_counts
    )
    parse_failure_cases = " ".join(
        f"WHEN {is_in('field', fields)} THEN IF(text IS NOT NULL AND {parse('text')} IS NULL, copies, 0)"
        for parse, fields in TYPED_COLUMNS.items()
    )
    profile = aggregate(
        union_all(value_counts, all_fields),
        ["field"],
        row_count="sum(copies)",
        null_values="sum(IF(text IS NULL, copies, 0))",
        distinct_values="count(text)",
        max_length="max(char_length(text))",
        unreadable_values=f"sum(CASE {parse_failure_cases} END)",
    )
    return profile.selectExpr(
        "split_part(field, '.', 1) AS table_name",
        "split_part(field, '.', 2) AS column_name",
        "* EXCEPT (field)",
    )

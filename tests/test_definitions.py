"""Test that each built-in query with reference SQL matches DuckDB and has a scalable physical plan."""

import re

import pytest

from carelake.cli import discover_queries
from carelake.definitions import list_definitions, build_definition_sql
from carelake.plans.gold import dim_date
from tests.support import assert_matches_sql, get_physical_plan, write_archive

QUERIES = discover_queries()
# Each streaming query must produce the same final table as its batch equivalent.
REFERENCE_SQL_NAMES = {
    **{name: name for name in list_definitions() if name in QUERIES},
    "stream_silver_encounters": "silver_encounters",
    "stream_patient_history": "silver_patients_history",
    "stream_utilization_monthly": "gold_utilization_monthly",
    "stream_readmissions": "readmission_pairs",
    "stream_load_quality": "load_quality",
}
ALWAYS_LISTED = [
    "cost_yoy",
    "dashboard_matrix",
    "gold_refresh",
    "kpi_payload",
    "orphan_audit",
    "raw_column_profile",
]


@pytest.mark.parametrize("name", REFERENCE_SQL_NAMES)
def test_query_matches_reference_sql(spark, archive, name):
    result_df = QUERIES[name](spark, archive)
    assert_matches_sql(
        result_df, build_definition_sql(REFERENCE_SQL_NAMES[name]), archive
    )
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python", get_physical_plan(result_df)
    )


@pytest.mark.parametrize("name", ALWAYS_LISTED)
def test_fixed_rows_are_returned_for_empty_tables(spark, tmp_path, name):
    empty_archive = write_archive(tmp_path)
    assert_matches_sql(
        QUERIES[name](spark, empty_archive), build_definition_sql(name), empty_archive
    )


def test_dim_date_matches_reference_sql(spark, archive):
    assert_matches_sql(dim_date(spark), build_definition_sql("calendar_days"), archive)

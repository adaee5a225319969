"""Tests for gold views and ad hoc SQL queries against them."""

import pytest

from carelake.serving.adhoc import StatementRefused, query_gold
from carelake.serving.views import describe_gold_views, register_gold_views
from tests.support import collect_ordered, rows


@pytest.fixture
def payers(spark, lake):
    lake.replace_table(
        spark.range(500).selectExpr("id AS payer_id", "'a; drop' AS payer_name"),
        "gold",
        "dim_payer",
    )
    register_gold_views(lake, ["dim_payer"])


def test_view_reflects_replaced_table(spark, lake, payers):
    register_gold_views(lake, ["dim_payer"])
    assert rows(describe_gold_views(spark, ["dim_payer"])) == [
        ("gold.dim_payer", "payer_id,payer_name", 500)
    ]
    lake.replace_table(spark.range(0).selectExpr("id AS Other"), "gold", "dim_payer")
    assert rows(describe_gold_views(spark, ["dim_payer"])) == [
        ("gold.dim_payer", "other", 0)
    ]


def test_row_limit_depends_on_query_type(spark, payers):
    expected_counts = {
        "SELECT * FROM gold.dim_payer;": 100,
        "select * from GOLD.dim_payer where payer_name = 'a; drop' -- group by x limit 1": 100,
        "WITH p AS (SELECT * FROM gold.dim_payer) SELECT * FROM p": 100,
        "SELECT * FROM gold.dim_payer LIMIT 150": 150,
        "SELECT * FROM gold.dim_payer LIMIT 400": 200,
        "SELECT payer_id, count(*) FROM gold.dim_payer GROUP BY ALL HAVING count(*) > 0": 200,
    }
    assert {
        sql: query_gold(spark, sql).count() for sql in expected_counts
    } == expected_counts


def test_row_limit_preserves_sort_order(spark, payers):
    result_df = query_gold(
        spark, "SELECT payer_id FROM gold.dim_payer ORDER BY payer_id DESC"
    )
    assert collect_ordered(result_df) == [(n,) for n in range(499, 399, -1)]


def test_rejects_statements_other_than_read_only_select_on_gold(spark, archive, payers):
    spark.sql("SELECT 'made up' AS ssn").createOrReplaceTempView("patients")
    # Examples of invalid or unsafe statements that must never be executed.
    statements = [
        "",
        "SELECT 1; SELECT 2",
        "DROP VIEW gold.dim_payer",
        "SET spark.sql.ansi.enabled = false",
        "CACHE TABLE t AS SELECT 1",
        "EXECUTE IMMEDIATE 'DROP VIEW gold.dim_payer'",
        "WITH p AS (SELECT 1) INSERT INTO gold.dim_payer SELECT * FROM p",
        "SELECT * FROM gold.dim_payer JOIN parquet.`FILES` ON payer_name = id",
        "SELECT (SELECT max(ssn) FROM patients)",
        "WITH p AS (SELECT * FROM bronze.patients) SELECT * FROM p",
        "WITH patients AS (SELECT * FROM patients) SELECT * FROM patients",
        "SELECT * FROM IDENTIFIER('pat' || 'ients')",
        "SELECT Reflect('java.lang.System', 'getenv')",
        "SELECT CASE WHEN true THEN java_method('java.lang.System', 'getenv') END",
        "SELECT * FROM VALUES (reflect('java.lang.System', 'getenv'))",
        "SELECT count(*) OVER w FROM VALUES (1) WINDOW w AS (ORDER BY reflect('java.lang.System', 'getenv'))",
        "SELECT IDENTIFIER('re' || 'flect')('java.lang.System', 'getenv')",
        "SELECT TRANSFORM(payer_id) USING 'cat' FROM gold.dim_payer",
        "SELECT '${env:HOME}'",
    ]
    for sql in statements:
        with pytest.raises(StatementRefused):
            query_gold(spark, sql.replace("FILES", f"{archive}/raw_patients.parquet"))
    assert spark.table("gold.dim_payer").count() == 500

"""Ad hoc SQL on the gold views, restricted to a single read-only statement with a row limit.

`spark.sql` executes commands eagerly, so the statement is first validated as a query with Spark's parser.
This guards against mistakes, such as those in generated SQL, but is not a substitute for access control.
"""

import json
from collections import defaultdict

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from carelake.serving.views import SCHEMA

MAX_ROWS = 200
# Queries with no LIMIT or aggregation return record-level data, so they get a lower row limit.
MAX_PLAIN_ROWS = 100

# Plan nodes for reflect, java_method and TRANSFORM, which allow a query to execute external code.
_EXTERNAL_CODE_NODES = ("CallMethodViaReflection", "TryReflect", "ScriptTransformation")
# Plan nodes that scan stored data.
_SCAN_NODES = ("LogicalRelation", "HiveTableRelation", "DataSourceV2Relation")


class StatementRefused(ValueError):
    """Raised when the SQL is not a single read-only SELECT on the gold views."""


def query_gold(
    spark: SparkSession,
    sql: str,
    max_rows: int = MAX_ROWS,
    max_plain_rows: int = MAX_PLAIN_ROWS,
) -> DataFrame:
    """Validate a SELECT and return its result up to the row limit, preserving its ordering.

    Raises `StatementRefused` before execution if validation fails.
    """
    statement = sql.strip().removesuffix(";")
    if "${" in statement:
        raise StatementRefused(
            "Settings and environment variables may not be substituted."
        )
    try:
        parsed_nodes = _group_nodes_by_type(
            spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
        )
        result = spark.sql(statement)
    except AnalysisException as error:
        raise StatementRefused(
            f"Expected exactly one select that Spark can run. {error}"
        ) from None
    _check_reads_only_gold(
        _group_nodes_by_type(result._jdf.queryExecution().analyzed())
    )

    is_plain_select = not parsed_nodes["GlobalLimit"] and not parsed_nodes["Aggregate"]
    return result.limit(min(max_rows, max_plain_rows) if is_plain_select else max_rows)


def _group_nodes_by_type(plan) -> dict[str, list[dict]]:
    """Group a logical plan's operators and expressions by class name, including those in subqueries."""
    nodes = defaultdict(list)

    def collect_node(node: dict) -> dict:
        nodes[node.get("class", "").rpartition(".")[2]].append(node)
        return node

    json.loads(plan.toJSON(), object_hook=collect_node)
    return nodes


def _check_reads_only_gold(nodes: dict[str, list[dict]]) -> None:
    if any(nodes[node_type] for node_type in _EXTERNAL_CODE_NODES):
        raise StatementRefused("A statement may not call Java methods or scripts.")
    view_schemas = [
        view["desc"]["identifier"].get("database") for view in nodes["View"]
    ]
    # Each gold view contains exactly one scan, so any additional scan reads data outside the gold views.
    if set(view_schemas) - {SCHEMA} or sum(
        len(nodes[node_type]) for node_type in _SCAN_NODES
    ) > len(view_schemas):
        raise StatementRefused(f"A statement may read only the views in {SCHEMA}.")

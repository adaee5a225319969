"""The KPI document: aggregate metrics that may be exported from the warehouse. It contains no identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from carelake.operators.grouping import aggregate, get_top_n
from carelake.operators.joins import union_all
from carelake.schemas import DOUBLE, STAR_SCHEMAS, record
from carelake.sources.lake import Lake

RECENT_UTILIZATION_ROWS = 24
TOP_CONDITIONS = 10
KPI_DOCUMENT_SCHEMA = record(
    monthly_utilization=ArrayType(STAR_SCHEMAS["agg_utilization_monthly"]),
    top_conditions_by_cost=ArrayType(STAR_SCHEMAS["agg_cost_by_condition"]),
    overall_30d_readmission_rate=DOUBLE,
)


def get_recent_utilization(
    monthly_utilization: DataFrame, n: int = RECENT_UTILIZATION_ROWS
) -> DataFrame:
    """Return the latest `n` utilization rows. Each month has one row per class, so this is not `n` months."""
    return get_top_n(
        monthly_utilization,
        [F.desc_nulls_last("month"), F.asc_nulls_last("encounter_class")],
        n,
    )


def top_conditions(cost_by_condition: DataFrame, n: int = TOP_CONDITIONS) -> DataFrame:
    """Return the top `n` conditions by total cost."""
    return get_top_n(
        cost_by_condition,
        [F.desc_nulls_last("total_cost"), F.asc_nulls_last("condition_desc")],
        n,
    )


def overall_readmission_rate(agg_readmission: DataFrame) -> DataFrame:
    """Return one row with total readmissions divided by total discharges.

    The rate is rounded half to even to 4 decimals, and is 0 if there are no discharges.
    """
    rate_expr = "try_divide(CAST(sum(readmissions) AS DECIMAL(19, 0)), sum(inpatient_discharges))"
    return aggregate(
        agg_readmission,
        [],
        readmission_rate=f"coalesce(double(bround({rate_expr}, 4)), 0D)",
    )


def _collect_ordered_array(ranked: DataFrame) -> DataFrame:
    """Aggregate a `get_top_n` result into a single row with an array of structs ordered by position."""
    entry_expr = f"struct({', '.join(ranked.columns[1:])}) AS entry"
    return aggregate(
        ranked,
        [],
        entries=f"sort_array(collect_list(struct(position, {entry_expr}))).entry",
    )


def kpi_payload(
    agg_utilization_monthly: DataFrame,
    agg_cost_by_condition: DataFrame,
    agg_readmission_30d: DataFrame,
) -> DataFrame:
    """Build the KPI document as one row matching `KPI_DOCUMENT_SCHEMA`, using only the three gold aggregates."""
    sections = [
        _collect_ordered_array(get_recent_utilization(agg_utilization_monthly)),
        _collect_ordered_array(top_conditions(agg_cost_by_condition)),
        overall_readmission_rate(agg_readmission_30d),
    ]
    single_row = sections[0].sparkSession.sql("SELECT 1")
    return single_row.select(*(section.scalar() for section in sections)).toDF(
        *KPI_DOCUMENT_SCHEMA.names
    )


def write_kpi_document(lake: Lake, payload: DataFrame) -> DataFrame:
    """Overwrite the lake's KPI document as JSON with explicit nulls, then read it back."""
    path = lake.path("serving", "kpi_document")
    payload.write.mode("overwrite").json(path, ignoreNullFields=False)
    return lake.spark.read.schema(KPI_DOCUMENT_SCHEMA).json(path)


def flatten_kpi_payload(payload: DataFrame) -> DataFrame:
    """Flatten the KPI document into one row per array element, plus one row for the readmission rate."""
    exploded_sections = [
        payload.selectExpr(
            f"'{name}' AS section", f"posexplode({name}) AS (index, entry)"
        ).selectExpr("section", "index + 1 AS position", "entry.*")
        for name in ("monthly_utilization", "top_conditions_by_cost")
    ]
    rate_section = payload.selectExpr(
        "'overall_30d_readmission_rate' AS section",
        "1 AS position",
        "overall_30d_readmission_rate AS readmission_rate",
    )
    return union_all(*exploded_sections, rate_section).selectExpr(
        "section",
        "position",
        "month",
        "encounter_class",
        "condition_desc",
        "encounters",
        "patients",
        "total_cost",
        "avg_los_days",
        "avg_cost_per_encounter",
        "readmission_rate",
    )

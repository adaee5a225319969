"""Predefined reports and dashboards. Each takes a Spark session and the directory of a lake or an archive."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.dates import start_of_day
from carelake.operators.joins import union_all
from carelake.plans.warehouse import (
    REPORTING_DATE,
    StoredWarehouse,
    Warehouse,
    open_warehouse,
)
from carelake.serving import kpi, reports, star, summary_log
from carelake.serving import measures as dashboard
from carelake.serving.adhoc import query_gold
from carelake.serving.measures import (
    MEASURES_WITH_YOY,
    compute_measure_subtotals,
    compute_measures,
)
from carelake.serving.narrative import RuleBasedNarrator
from carelake.serving.views import register_gold_views
from carelake.serving.year_over_year import cost_yoy_pct
from carelake.sources.deliveries import load_dates
from carelake.sources.lake import Lake

STAR_COLUMNS = """
    encounter_id patient_id provider_id payer_id organization_id encounter_class total_claim_cost
    length_of_stay_days readmitted_30d gender race age_group patient_city patient_state provider_name specialty
    provider_organization_id provider_city provider_state payer_name year quarter month weekday
""".split()

MATRIX_DATE_RANGE = (date(2015, 2, 15), date(2025, 8, 20))

# The largest claims, and the patients with the most encounters.
SAVED_STATEMENTS = {
    "plain": """
        SELECT encounter_id AS id, total_claim_cost AS value FROM gold.fact_encounters
        ORDER BY value DESC NULLS LAST, id""",
    "grouped": """
        SELECT patient_id AS id, count(*) AS value FROM gold.fact_encounters GROUP BY patient_id
        ORDER BY value DESC NULLS LAST, id""",
}


def _load_gold_tables(
    spark: SparkSession, data_dir: str, *tables: str
) -> list[DataFrame]:
    return list(map(open_warehouse(spark, data_dir).gold, tables))


def _load_star_join(
    spark: SparkSession,
    data_dir: str,
    *dimensions: str,
    fields: Sequence[str] = (),
    as_of: date | None = None,
) -> DataFrame:
    warehouse = open_warehouse(spark, data_dir, as_of)
    return star.star_join(
        warehouse.facts(*fields), **{name: warehouse.gold(name) for name in dimensions}
    )


def _write_kpis(lake: Lake, warehouse: Warehouse) -> DataFrame:
    return kpi.write_kpi_document(lake, kpi.kpi_payload(**warehouse.aggregates()))


def adhoc_gold_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the saved SQL statements against the fact view and add row numbers to each row-limited result."""
    warehouse = open_warehouse(spark, data_dir)
    if isinstance(warehouse, StoredWarehouse):
        lake = warehouse.lake
    else:
        lake = Lake.scratch(spark)
        lake.table("gold", "fact_encounters").replace(warehouse.gold("fact_encounters"))
    register_gold_views(lake, ["fact_encounters"])
    results = [
        query_gold(spark, sql).selectExpr(
            f"'{name}' AS statement",
            "row_number() OVER (ORDER BY monotonically_increasing_id()) AS position",
            "id",
            "double(value) AS value",
        )
        for name, sql in SAVED_STATEMENTS.items()
    ]
    return union_all(*results)


def cost_by_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the encounter count and total claim cost per payer name, highest cost first."""
    warehouse = open_warehouse(spark, data_dir)
    return reports.cost_by_payer(
        warehouse.encounters("payer_id", "total_claim_cost"),
        warehouse.gold("dim_payer"),
    )


def top_payer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payer with the highest total claim cost."""
    warehouse = open_warehouse(spark, data_dir)
    return reports.top_payer(
        warehouse.encounters("payer_id", "total_claim_cost"),
        warehouse.gold("dim_payer"),
    )


def provider_readmission_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day readmission rate for each provider name with at least 20 discharges."""
    return reports.provider_readmission_rates(
        *_load_gold_tables(spark, data_dir, "agg_readmission_30d", "dim_provider")
    )


def top_readmission_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten provider names with the highest readmission rate."""
    return reports.top_readmission_providers(
        *_load_gold_tables(spark, data_dir, "agg_readmission_30d", "dim_provider")
    )


def los_by_age_group(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return the average inpatient length of stay per age band."""
    warehouse = open_warehouse(spark, data_dir, as_of)
    return reports.los_by_age_group(warehouse.stays(), warehouse.gold("dim_patient"))


def er_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count emergency encounters per year."""
    return reports.er_by_year(
        open_warehouse(spark, data_dir).encounters("encounter_class")
    )


def star_join(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Return every fact with its patient, provider, payer and calendar attributes, for self-service analysis."""
    id_cols = ["provider_id", "payer_id", "organization_id"]
    facts = _load_star_join(
        spark,
        data_dir,
        "dim_patient",
        "dim_provider",
        "dim_payer",
        "dim_date",
        fields=id_cols,
        as_of=as_of,
    )
    return facts.selectExpr(*STAR_COLUMNS)


def measures_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the dashboard measures over all encounters."""
    return compute_measures(_load_star_join(spark, data_dir))


def measures_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measures per calendar year and encounter class."""
    return compute_measures(
        _load_star_join(spark, data_dir, "dim_date"), by=["year", "encounter_class"]
    )


def measures_by_demographics(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute the measures per patient state, age band, gender and race."""
    facts = _load_star_join(spark, data_dir, "dim_patient", as_of=as_of)
    measures_df = compute_measures(
        facts, by=["patient_state", "age_group", "gender", "race"]
    )
    return measures_df.withColumnRenamed("patient_state", "state")


def measures_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measures per provider; unknown providers are grouped into one row with null keys."""
    group_cols = ["known_provider_id", "provider_name", "specialty"]
    facts = _load_star_join(spark, data_dir, "dim_provider", fields=["provider_id"])
    return compute_measures(facts, by=group_cols).withColumnRenamed(
        group_cols[0], "provider_id"
    )


def measures_sliced(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compute the measures per payer for outpatient and urgent care in the last full year."""
    warehouse = open_warehouse(spark, data_dir)
    last_year_df = warehouse.facts_of(as_of.year - 1, as_of.year - 1, "payer_id")
    facts = star.star_join(last_year_df, dim_payer=warehouse.gold("dim_payer"))
    return compute_measures(
        facts, by=["payer_name"], classes=["outpatient", "urgentcare"]
    )


def measures_calendar_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the measures per year, quarter and month, plus a grand total."""
    return compute_measure_subtotals(
        _load_star_join(spark, data_dir, "dim_date"), ["year", "quarter", "month"]
    )


def dashboard_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all measures and year-over-year cost for women's hospital and urgent care, by year, class and month."""
    warehouse, (start_date, end_date) = (
        open_warehouse(spark, data_dir),
        MATRIX_DATE_RANGE,
    )
    matrix = compute_measure_subtotals(
        star.star_join(
            warehouse.facts_of(start_date.year - 1, end_date.year),
            dim_patient=warehouse.gold("dim_patient"),
            dim_date=warehouse.gold("dim_date"),
        ),
        ["year", "encounter_class", "month"],
        list(MEASURES_WITH_YOY),
        where="gender = 'F'",
        classes=["inpatient", "outpatient", "urgentcare"],
        days=MATRIX_DATE_RANGE,
    )
    return matrix.replace("encounter_class", "class", "grain")


def dashboard_as_of(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> DataFrame:
    """Compute trailing 12-month measures per age band, as of the given date or else each encounter load date."""
    warehouse = open_warehouse(spark, data_dir)
    days = [as_of] if as_of else load_dates(warehouse.delivered("encounters"))
    facts = warehouse.facts_of(
        min(days, default=REPORTING_DATE).year - 2,
        max(days, default=REPORTING_DATE).year,
    )
    return dashboard.dashboard_as_of(facts, warehouse.current_patients(), days)


def cost_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare claim cost year over year for every year, quarter and month in the calendar."""
    return cost_yoy_pct(open_warehouse(spark, data_dir).encounters("total_claim_cost"))


def cost_yoy_by_payer(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Compare claim cost year over year per payer, class and month of the last full year."""
    warehouse = open_warehouse(spark, data_dir)
    claims = warehouse.encounters("payer_id", "encounter_class", "total_claim_cost")
    yoy_df = cost_yoy_pct(
        star.star_join(claims, dim_payer=warehouse.gold("dim_payer")),
        grains=["month"],
        by=["payer_name", "encounter_class"],
        first_year=as_of.year - 1,
        last_year=as_of.year - 1,
    )
    return yoy_df.drop("grain").withColumnRenamed("period_start", "month_start")


def recent_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recent monthly utilization rows."""
    return kpi.get_recent_utilization(
        open_warehouse(spark, data_dir).gold("agg_utilization_monthly")
    )


def top_conditions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten conditions by cost."""
    return kpi.top_conditions(
        open_warehouse(spark, data_dir).gold("agg_cost_by_condition")
    )


def overall_readmission_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 30-day readmission rate across all inpatient stays."""
    return kpi.overall_readmission_rate(
        open_warehouse(spark, data_dir).gold("agg_readmission_30d")
    )


def kpi_payload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the KPI document used for the management summary and return it flattened into rows."""
    return kpi.flatten_kpi_payload(
        _write_kpis(Lake.scratch(spark), open_warehouse(spark, data_dir))
    )


def exec_summary_narrative(
    spark: SparkSession, data_dir: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return a copy of the summary log with a new KPI summary timestamped at the end of the reporting day."""
    warehouse = open_warehouse(spark, data_dir)
    lake = Lake.scratch(spark)
    summary_log.append_entries(lake, warehouse.gold("exec_summary"))
    document = _write_kpis(lake, warehouse)
    summary_log.publish_summary(
        lake, document, RuleBasedNarrator(), start_of_day(as_of) + timedelta(days=1)
    )
    return lake.read_table("gold", "exec_summary")


def latest_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest management summary in the log."""
    return summary_log.get_latest_summary(
        open_warehouse(spark, data_dir).gold("exec_summary")
    )

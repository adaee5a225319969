"""A common interface to silver and gold tables, whether stored in a lake or derived on demand."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.dates import in_years, start_of_day
from carelake.functions.text import is_in
from carelake.operators.history import get_current_versions
from carelake.plans import gold, silver
from carelake.schemas import STAR_SCHEMAS
from carelake.sources.bronze import bronze_to_raw, get_bronze_table
from carelake.sources.deliveries import read_archived_summaries, read_raw_table
from carelake.sources.lake import Lake
from carelake.sources.layouts import CURRENT_VERSION_FILTER, INPATIENT_FILTER
from carelake.sources.scratch import materialize

# Default as-of date for the built-in queries. It is fixed so that results are reproducible.
REPORTING_DATE = date(2026, 1, 1)
REPORTING_TIME = start_of_day(REPORTING_DATE)


@dataclass(frozen=True)
class DerivedWarehouse:
    """Derives each table on demand from the raw archive in `data_dir`.

    The fact table's plan reads its input in several branches, so that input is cleaned once and materialized
    in scratch space.
    """

    spark: SparkSession
    data_dir: str
    as_of: date = REPORTING_DATE

    def delivered(self, table: str) -> DataFrame:
        """Read all raw rows of a source table."""
        return read_raw_table(self.spark, self.data_dir, table)

    def silver(self, table: str) -> DataFrame:
        """Build a silver table by name. For patients, this is the SCD2 address history across all loads."""
        clean_fn = (
            silver.patient_history if table == "patients" else silver.CLEANERS[table]
        )
        return clean_fn(self.delivered(table))

    def gold(self, table: str) -> DataFrame:
        """Build a gold table by name."""
        match table:
            case "dim_date":
                return gold.dim_date(self.spark)
            case "dim_patient":
                return gold.dim_patient(self.silver("patients"), self.as_of)
            case "dim_provider":
                return self.silver("providers")
            case "dim_payer":
                return self.silver("payers")
            case "fact_encounters":
                return gold.fact_encounters(
                    materialize(
                        self.silver("encounters").select(*gold.FACT_INPUT_COLUMNS)
                    )
                )
            case "agg_readmission_30d":
                return gold.agg_readmission_30d(self.stays("provider_id"))
            case "agg_cost_by_condition":
                return gold.agg_cost_by_condition(
                    self.silver("conditions"), self.encounters("total_claim_cost")
                )
            case "agg_utilization_monthly":
                encounters = self.encounters(
                    "stop_ts", "encounter_class", "total_claim_cost"
                )
                return gold.agg_utilization_monthly(
                    gold.with_length_of_stay(encounters)
                )
            case "exec_summary":
                return read_archived_summaries(self.spark, self.data_dir)
        raise KeyError(f"Gold has no table {table}")

    def aggregates(self) -> dict[str, DataFrame]:
        """Build all three aggregates, keyed by name. They share one fact input, so encounters are cleaned once."""
        return gold.aggregates(self.facts("provider_id"), self.silver("conditions"))

    def facts(self, *fields: str) -> DataFrame:
        """Build fact rows, materializing only the required fields, the measure inputs and `fields`."""
        return gold.with_fact_columns(
            materialize(self.encounters(*gold.MEASURE_INPUT_FIELDS, *fields))
        )

    def facts_of(self, first_year: int, last_year: int, *fields: str) -> DataFrame:
        """Return the `facts` rows that start within the given years, inclusive."""
        return self.facts(*fields).filter(in_years("start_ts", first_year, last_year))

    def current_patients(self) -> DataFrame:
        """Return the current SCD2 version of each patient."""
        return get_current_versions(self.silver("patients"))

    def encounters(self, *fields: str) -> DataFrame:
        """Return silver encounters with only `encounter_id`, `patient_id`, `start_ts` and the requested fields."""
        return silver.clean_encounter_fields(self.delivered("encounters"), fields)

    def stays(self, *fields: str) -> DataFrame:
        """Return inpatient fact rows with at least timestamps, length of stay, readmission flag and `fields`."""
        encounters = self.encounters("stop_ts", "encounter_class", *fields)
        return gold.with_length_of_stay(gold.flag_readmitted_stays(encounters))


@dataclass(frozen=True)
class StoredWarehouse:
    """Reads precomputed tables from a refreshed lake, so queries avoid the cost of cleaning and modelling."""

    lake: Lake
    as_of: date | None = None

    @property
    def spark(self) -> SparkSession:
        """The lake's SparkSession."""
        return self.lake.spark

    def delivered(self, table: str, load_id: str | None = None) -> DataFrame:
        """Read the ingested rows of a source table, optionally filtered to one `load_id`."""
        return self._ingested(table, load_id).drop("_load")

    def procedures_by_ingestion(self, load_id: str | None = None) -> DataFrame:
        """Return cleaned procedures with their `_load` id, which is used in place of a natural key."""
        return silver.clean_procedures(
            self._ingested("procedures", load_id), keep=["_load"]
        )

    def _ingested(self, table: str, load_id: str | None) -> DataFrame:
        raw_rows = bronze_to_raw(
            get_bronze_table(self.spark, self.lake.path("bronze", table), table).scan(),
            table,
        )
        return (
            raw_rows if load_id is None else raw_rows.filter(is_in("_load", [load_id]))
        )

    def silver(self, table: str) -> DataFrame:
        """Read a silver table by name."""
        return self.lake.read_table("silver", table)

    def gold(self, table: str) -> DataFrame:
        """Read a gold table by name. Patient ages are as of the last refresh unless `as_of` is set."""
        if table == "dim_patient" and self.as_of:
            return gold.dim_patient(self.current_patients(), self.as_of)
        return self.lake.read_table("gold", table)

    def aggregates(self) -> dict[str, DataFrame]:
        """Read all three aggregates, keyed by name."""
        return {
            table: self.gold(table)
            for table in STAR_SCHEMAS
            if table.startswith("agg_")
        }

    def facts(self, *fields: str) -> DataFrame:
        """Read the fact table. `fields` is ignored because Spark prunes unused columns."""
        return self.gold("fact_encounters")

    def facts_of(self, first_year: int, last_year: int, *fields: str) -> DataFrame:
        """Read the `facts` rows that start within the given years, inclusive, using partition pruning."""
        date_filter = (
            f"start_date_key >= {first_year}0101 AND start_date_key <= {last_year}1231"
        )
        partition_filter = self.lake.periods.holding(first_year, last_year)
        return self.lake.read_table(
            "gold", "fact_encounters", f"{partition_filter} AND {date_filter}"
        )

    def current_patients(self) -> DataFrame:
        """Return the current SCD2 version of each patient."""
        return self.lake.read_table("silver", "patients", CURRENT_VERSION_FILTER)

    def encounters(self, *fields: str) -> DataFrame:
        """Return silver encounters with only `encounter_id`, `patient_id`, `start_ts` and the requested fields."""
        return self.silver("encounters").selectExpr(
            *silver.REQUIRED_ENCOUNTER_FIELDS, *fields
        )

    def stays(self, *fields: str) -> DataFrame:
        """Read inpatient fact rows. `fields` is ignored because Spark prunes unused columns."""
        return self.lake.read_table("gold", "fact_encounters", INPATIENT_FILTER)


Warehouse = DerivedWarehouse | StoredWarehouse


def dimensions(warehouse: Warehouse, as_of: date) -> dict[str, DataFrame]:
    """Build the four dimensions from silver tables, keyed by name, with patient ages computed on `as_of`."""
    return {
        "dim_patient": gold.dim_patient(warehouse.current_patients(), as_of),
        "dim_provider": warehouse.silver("providers"),
        "dim_payer": warehouse.silver("payers"),
        "dim_date": gold.dim_date(warehouse.spark),
    }


def open_warehouse(
    spark: SparkSession, data_dir: str, as_of: date | None = None
) -> Warehouse:
    """Open a warehouse over a refreshed lake or a raw archive. `as_of` overrides the date used for ages."""
    lake = Lake(spark, data_dir)
    if lake.has_table("bronze", "encounters"):
        return StoredWarehouse(lake, as_of)
    return DerivedWarehouse(spark, data_dir, as_of or REPORTING_DATE)

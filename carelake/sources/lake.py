"""The data lake: a root directory with landing, bronze, silver and gold zones."""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from carelake.functions.dates import utc_day
from carelake.schemas import GOLD_SCHEMAS, SILVER_SCHEMAS
from carelake.session import run_concurrently
from carelake.sources import files, layouts
from carelake.sources.bronze import read_bronze
from carelake.sources.scratch import new_scratch_path
from carelake.sources.table import PartitionedTable

_SCHEMAS_BY_ZONE = {"silver": SILVER_SCHEMAS, "gold": GOLD_SCHEMAS}
_PERIOD_SETTING = "period_months="


def _build_table_layouts(
    periods: layouts.PeriodPartitioning,
) -> dict[tuple[str, str], dict]:
    """Return each table's partitioning and in-file sort order. Sorting lets class and date filters skip row groups."""
    start_date_layout = periods.layout(utc_day("start_ts"))
    return {
        ("silver", "patients"): {"layout": layouts.PARTITION_BY_CLOSING_MONTH},
        ("silver", "encounters"): {
            "layout": start_date_layout,
            "clustered_by": ["encounter_class", "start_ts"],
        },
        ("silver", "conditions"): {
            "layout": periods.layout("start_date"),
            "clustered_by": ["start_date"],
        },
        ("silver", "procedures"): {"layout": layouts.PARTITION_BY_LOAD},
        ("gold", "fact_encounters"): {
            "layout": layouts.PARTITION_BY_INPATIENT | start_date_layout,
            "clustered_by": ["encounter_class", "start_date_key"],
        },
    }


@dataclass(frozen=True)
class Lake:
    """Provides access to Parquet tables at `<root>/<zone>/<name>`. Only one job may write to a lake at a time."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Lake":
        """Return a new, empty lake in shared scratch space."""
        return cls(spark, new_scratch_path(spark, "lake"))

    @classmethod
    def create(cls, spark: SparkSession, root: str, period_months: int) -> "Lake":
        """Create a lake with a custom, immutable partition period for encounters and conditions."""
        lake = cls(spark, root)
        if period_months < 1 or files.find(
            spark, lake.path(f"{{silver,gold,{_PERIOD_SETTING}*}}")
        ):
            raise ValueError(
                "A period has at least one month, and can be chosen only for a new lake."
            )
        files.create(spark, lake.path(f"{_PERIOD_SETTING}{period_months}"))
        return lake

    @property
    def periods(self) -> layouts.PeriodPartitioning:
        """The period partitioning that the lake was created with, or the default if none was set."""
        marker_paths = files.find(self.spark, self.path(f"{_PERIOD_SETTING}*"))
        return layouts.PeriodPartitioning(
            *(int(marker_path.rpartition("=")[2]) for marker_path in marker_paths)
        )

    def path(self, *parts: str) -> str:
        """Return the path of a zone, or of a table within it."""
        return "/".join([self.root.rstrip("/"), *parts])

    def table(self, zone: str, name: str) -> PartitionedTable:
        """Return a table outside landing and bronze, with its declared schema and layout, if any."""
        schema = _SCHEMAS_BY_ZONE.get(zone, {}).get(name)
        return PartitionedTable(
            self.spark,
            self.path(zone, name),
            schema,
            **_build_table_layouts(self.periods).get((zone, name), {}),
        )

    @property
    def patient_history(self) -> PartitionedTable:
        """The silver patients table. It is the only table that can't be rebuilt, so a refresh merges into it."""
        return self.table("silver", "patients")

    def has_table(self, zone: str, name: str) -> bool:
        """Return whether the table's directory exists."""
        return files.exists(self.spark, self.path(zone, name))

    def read_table(self, zone: str, name: str, where: str = "true") -> DataFrame:
        """Read a table filtered by the `where` predicate, which may reference its partition columns."""
        if not self.has_table(zone, name):
            raise FileNotFoundError(f"{self.root} has no table {zone}.{name}")
        if zone == "bronze":
            return read_bronze(self.spark, self.path(zone, name), name, where)
        return self.table(zone, name).read(where=where)

    def replace_table(self, df: DataFrame, zone: str, name: str) -> DataFrame:
        """Overwrite a table's data and schema, then read it back. A failed write leaves the existing data intact."""
        if zone == "bronze" or (zone, name) in {
            ("silver", "patients"),
            ("gold", "exec_summary"),
        }:
            raise ValueError(f"{zone}.{name} keeps the past and can't be replaced.")
        table = self.table(zone, name)
        table.replace(df)
        return replace(table, schema=df.drop(*table.layout).schema).read()

    def replace_tables(
        self, zone: str, tables: Mapping[str, DataFrame]
    ) -> dict[str, DataFrame]:
        """Overwrite several independent tables concurrently."""
        return run_concurrently(
            self.spark,
            lambda name: self.replace_table(tables[name], zone, name),
            tables,
        )

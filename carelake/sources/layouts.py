"""Partition layouts for growing tables, chosen so that reads and upserts can prune most partitions."""

from dataclasses import dataclass
from datetime import date

from carelake.functions.dates import date_literal, utc_month

# Inpatient stays are a small share of encounters and the only input to the readmission flags.
PARTITION_BY_INPATIENT = {"_stay": "encounter_class <=> 'inpatient'"}
INPATIENT_FILTER = "_stay = 'true'"
# Closed SCD Type 2 versions are immutable.
PARTITION_BY_CLOSING_MONTH = {
    "_closed": f"coalesce({utc_month('effective_to')}, 'never')"
}
CURRENT_VERSION_FILTER = "_closed = 'never'"
# For tables without a primary key. Rows read from bronze already carry their ingestion ID.
PARTITION_BY_LOAD = {"_load": "'all'"}


def closed_since_filter(start_date: date) -> str:
    """Return a partition filter for versions closed in or after the month of `start_date`."""
    return f"_closed >= '{start_date.isoformat()[:7]}' AND NOT {CURRENT_VERSION_FILTER}"


@dataclass(frozen=True)
class PeriodPartitioning:
    """Time-based partitioning into periods of `months` months, each named after its first month (yyyyMM).

    Shorter periods reduce the data that an upsert rewrites, but produce more files.
    """

    months: int = 12

    def layout(self, date_expr: str) -> dict[str, str]:
        """Return a layout that partitions by the period containing `date_expr`."""
        return {"_period": self._name(date_expr)}

    def holding(self, first_year: int, last_year: int) -> str:
        """Return a partition filter for the periods that overlap an inclusive range of years."""
        return f"try_cast(_period AS INT) BETWEEN {self._name(date_literal(date(first_year, 1, 1)))} AND {last_year}12"

    def _name(self, date_expr: str) -> str:
        start_month_expr = f"((year({date_expr}) * 12 + month({date_expr}) - 1) DIV {self.months} * {self.months})"
        return f"({start_month_expr} DIV 12 * 100 + {start_month_expr} % 12 + 1)"

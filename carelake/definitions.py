"""What the queries return, stated a second time in plain SQL, so that the two can be checked against each other.

Each package keeps these statements in its `sql` folder, in DuckDB's dialect, one file per result. They are
written for clarity, with no regard for scale, and may use each other's names as tables.
"""

import re
from functools import cache
from pathlib import Path

from carelake.schemas import SOURCE_COLUMNS

# The results whose rows pass through the landing zone, where empty text becomes null.
_LANDED_QUERIES = {
    "land_source_snapshots",
    "bronze_backfill_all_dates",
    "refresh_end_to_end",
}


@cache
def _load_sql_statements() -> dict[str, str]:
    return {
        file.stem: file.read_text(encoding="utf-8")
        for file in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    used = [
        table
        for table in re.findall(r"(?:FROM|JOIN)\s+(\w+)", _load_sql_statements()[name])
        if table in _load_sql_statements()
    ]
    return list(
        dict.fromkeys(
            [
                *(needed for table in used for needed in _resolve_dependencies(table)),
                name,
            ]
        )
    )


def _landed_table_sql(table: str) -> str:
    cells = ", ".join(
        f"nullif({column}, '') AS {column}" for column in SOURCE_COLUMNS[table]
    )
    return f"(SELECT {cells}, ingest_date FROM raw_{table})"


def build_definition_sql(name: str, landed: bool = False) -> str:
    """A statement for the named result that needs only the `raw_` tables and `exec_summary`.

    With `landed`, any result is stated for rows that have been through the landing zone.
    """
    tables = ",\n".join(
        f"{table} AS (\n{_load_sql_statements()[table]})"
        for table in _resolve_dependencies(name)
    )
    if landed or name in _LANDED_QUERIES:
        tables = re.sub(
            r"(?<=FROM )raw_(\w+)", lambda source: _landed_table_sql(source[1]), tables
        )
    return f"WITH {tables}\nSELECT * FROM {name}"


def list_definitions() -> list[str]:
    """The names that `definition` knows."""
    return sorted(_load_sql_statements())

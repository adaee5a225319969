"""Erase patients from every zone of a lake and recompute the derived data."""

from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions.text import packed_id
from carelake.operators.quality import drop_null_rows
from carelake.operators.sieve import (
    key_hash_expr,
    flag_bloom_candidates,
    split_by_bloom_filter,
)
from carelake.plans import gold, silver
from carelake.plans.warehouse import StoredWarehouse
from carelake.serving.kpi import kpi_payload, write_kpi_document
from carelake.session import run_concurrently
from carelake.sources import files
from carelake.sources.bronze import get_bronze_table
from carelake.sources.deliveries import load_dates
from carelake.sources.lake import Lake
from carelake.sources.landing import (
    list_landed_dates,
    rewrite_landed,
    scan_landing,
    scan_loads,
    resolve_source_headers,
)
from carelake.sources.scratch import materialize
from carelake.sources.table import PartitionedTable

# The patient ID column and, where present, the encounter ID column of each raw table.
_RAW_REFERENCES = {
    "patients": ("id",),
    "conditions": ("patient", "encounter"),
    "procedures": ("patient", "encounter"),
    "encounters": ("patient", "id"),
}
_CURATED_TABLES = [
    *(("silver", name) for name in _RAW_REFERENCES),
    ("gold", "dim_patient"),
    ("gold", "fact_encounters"),
]


@dataclass(frozen=True)
class _Ids:
    """A materialized set of distinct IDs, each binary-encoded as `_id` and hashed with `key_hash_expr`."""

    packed: DataFrame
    hashes: DataFrame

    @classmethod
    def of(cls, rows: DataFrame, column: str) -> "_Ids":
        materialized = materialize(
            rows.selectExpr(
                f"{packed_id(column)} AS _id", f"{key_hash_expr([column])} AS hash"
            )
        )
        return cls(materialized.select("_id"), materialized.select("hash"))

    def join(self, rows: DataFrame, column: str, how: str) -> DataFrame:
        return rows.join(self.packed, F.expr(f"{packed_id(column)} = _id"), how)

    def named_by(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose `column` matches one of the IDs."""
        candidates, _ = split_by_bloom_filter(rows, [column], self.hashes)
        return self.join(candidates, column, "left_semi")


# A table's patient and encounter ID columns, each paired with the IDs to erase.
_References = Sequence[tuple[str, _Ids]]


def erase_patients(lake: Lake, patients: DataFrame) -> None:
    """Delete every row that references a `patient_id` in `patients`, or an encounter whose latest record does.

    `patients` may be of any size. All other rows keep their lineage and history, and only affected partitions and
    landing directories are rewritten. The operation is idempotent, so rerun it after a failure.
    Raises ValueError if the lake has streaming state, because that state can't be edited.
    """
    spark = lake.spark
    warehouse = StoredWarehouse(lake)
    if files.exists(spark, lake.path("live")):
        raise ValueError(
            f"{lake.path('live')} holds the state of streams, from which nothing can be erased."
        )
    patient_ids = _Ids.of(
        drop_null_rows(patients, ["patient_id"]).select("patient_id").distinct(),
        "patient_id",
    )
    raw_encounters = drop_null_rows(
        silver.prune_raw_columns(warehouse.delivered("encounters"), ["patient_id"]),
        ["id"],
    )
    # Prefilter before deduplicating: only encounters that ever referenced a target patient can match on their latest record.
    candidates, _ = split_by_bloom_filter(
        raw_encounters, ["patient"], patient_ids.hashes
    )
    candidate_versions, _ = split_by_bloom_filter(
        raw_encounters, ["id"], candidates.selectExpr(key_hash_expr(["id"]))
    )
    ids_to_erase = (
        patient_ids,
        _Ids.of(
            patient_ids.named_by(
                silver.get_latest_records(candidate_versions), "patient"
            ),
            "id",
        ),
    )

    def resolve_raw_references(table: str, columns: Sequence[str]) -> _References:
        headers = resolve_source_headers(table, columns)
        return [
            (f"`{headers[column]}`", ids)
            for column, ids in zip(_RAW_REFERENCES[table], ids_to_erase)
        ]

    def erase_from_landing(table: str) -> None:
        scan = partial(scan_loads, spark, lake.path("landing"), table)
        for header, ingest_dates in _group_dates_by_header(lake, table).items():
            references = resolve_raw_references(table, header)
            if affected_dates := _find_affected_partitions(
                ingest_dates, scan, load_dates, references
            ):
                rewrite_landed(
                    _exclude_erased_rows(scan(affected_dates), references),
                    lake.path("landing"),
                    table,
                    affected_dates,
                )

    def erase_from_bronze(name: str) -> None:
        table = get_bronze_table(spark, lake.path("bronze", name), name)
        _erase_from_table(table, resolve_raw_references(name, table.schema.names))

    def erase_from_curated(table_key: tuple[str, str]) -> None:
        table = lake.table(*table_key)
        references = zip(("patient_id", "encounter_id"), ids_to_erase)
        _erase_from_table(
            table,
            [
                (column, ids)
                for column, ids in references
                if column in table.schema.names
            ],
        )

    run_concurrently(spark, erase_from_landing, _RAW_REFERENCES)
    run_concurrently(spark, erase_from_curated, _CURATED_TABLES)
    run_concurrently(spark, erase_from_bronze, ["patients", "conditions", "procedures"])
    # Erase bronze encounters last: a retry after a failure needs them to map encounters to patients.
    erase_from_bronze("encounters")

    if lake.has_table("silver", "encounters"):
        lake.replace_table(
            silver.dq_summary(warehouse.silver("encounters")), "silver", "dq_summary"
        )
    if lake.has_table("gold", "fact_encounters"):
        lake.replace_tables(
            "gold",
            gold.aggregates(
                warehouse.gold("fact_encounters"), warehouse.silver("conditions")
            ),
        )
        write_kpi_document(lake, kpi_payload(**warehouse.aggregates()))


def _group_dates_by_header(lake: Lake, table: str) -> dict[tuple[str, ...], list[date]]:
    """Group landing dates by header for batch erasure, to avoid redistributing the ID sets for each date."""
    dates_by_header = defaultdict(list)
    for ingest_date in list_landed_dates(lake.spark, lake.path("landing"), table):
        dates_by_header[
            tuple(
                scan_landing(
                    lake.spark, lake.path("landing"), table, ingest_date
                ).columns
            )
        ].append(ingest_date)
    return dates_by_header


def _find_affected_partitions(
    partitions: Collection,
    scan: Callable[[set], DataFrame],
    get_partitions: Callable[[DataFrame], Collection],
    references: _References,
) -> set:
    """Return the `partitions` that contain rows to erase. Partitions that already matched are not rescanned."""
    affected = set()
    for column, ids in references:
        if remaining := set(partitions) - affected:
            affected.update(get_partitions(ids.named_by(scan(remaining), column)))
    return affected


def _exclude_erased_rows(rows: DataFrame, references: _References) -> DataFrame:
    """Return the rows that reference none of the IDs. Only Bloom filter candidates go through the anti joins."""
    flag_columns = [f"_suspect_{i}" for i in range(len(references))]
    for flag_column, (column, ids) in zip(flag_columns, references):
        rows = flag_bloom_candidates(rows, [column], ids.hashes, flag_column)
    is_candidate = " OR ".join(flag_columns)
    candidates = rows.filter(is_candidate).drop(*flag_columns)
    for column, ids in references:
        candidates = ids.join(candidates, column, "left_anti")
    return rows.filter(f"NOT ({is_candidate})").drop(*flag_columns).union(candidates)


def _erase_from_table(table: PartitionedTable, references: _References) -> None:
    if partitions := _find_affected_partitions(
        table.partitions_of(table.scan()), table.scan, table.partitions_of, references
    ):
        table.replace(
            _exclude_erased_rows(table.scan(partitions), references), partitions
        )

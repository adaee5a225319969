"""Incremental updates to stored silver tables and the encounter fact table, avoiding a full rebuild."""

from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame

from carelake.functions.dates import as_utc, time_literal
from carelake.operators.changes import row_changes
from carelake.operators.history import (
    to_observations,
    scd2_merge_observations,
    scd2_build_history,
)
from carelake.operators.joins import matching, not_matching, union_all
from carelake.plans.gold import FACT_INPUT_COLUMNS, fact_encounters, filter_by_class
from carelake.plans.silver import (
    TRACKED_ADDRESS_COLUMNS,
    validate_encounters,
    clean_patients,
)
from carelake.sources.layouts import (
    CURRENT_VERSION_FILTER,
    INPATIENT_FILTER,
    closed_since_filter,
)
from carelake.sources.scratch import materialize
from carelake.sources.table import PartitionedTable

_ENCOUNTER_KEY = ("encounter_id",)


def merge_patients(
    history: PartitionedTable, raw_patients: DataFrame, effective_ts: datetime
) -> None:
    """Merge each patient's latest record into the SCD2 history as of `effective_ts`, initializing it if empty.

    The merge is atomic and idempotent.
    """
    observations = to_observations(
        clean_patients(raw_patients),
        TRACKED_ADDRESS_COLUMNS,
        time_literal(effective_ts),
    )
    merge_observations(history, observations, as_utc(effective_ts).date())


def merge_observations(
    history: PartitionedTable,
    observations: DataFrame,
    since: date,
    replayed: bool = False,
) -> None:
    """Merge patient observations dated `since` or later. Versions closed in earlier months are not read."""
    if not history.partitions():
        history.replace(scd2_build_history(observations, "patient_id"))
        return
    merged = scd2_merge_observations(
        history.read(where=CURRENT_VERSION_FILTER), observations, "patient_id", replayed
    )
    history.replace(
        union_all(history.read(where=closed_since_filter(since)), merged), partitions=()
    )


@dataclass(frozen=True)
class FactChanges:
    """A materialized change set from `row_changes` that has not yet been applied to the fact table."""

    fact: PartitionedTable
    rows: DataFrame

    @classmethod
    def of(cls, fact: PartitionedTable, updates: DataFrame) -> "FactChanges":
        """Compute the change set for `updates`: materialized raw rows, unique by id and newer than all fact rows.

        Only these encounters and the stays of patients with an inserted, updated or deleted stay are
        recomputed, since a readmission flag depends only on the same patient's inpatient stays.
        """
        incoming = validate_encounters(updates).select(*FACT_INPUT_COLUMNS)
        update_keys = updates.selectExpr("id AS encounter_id")
        existing = materialize(
            matching(
                fact.read(fact.partitions_of(fact.locate(update_keys))),
                update_keys,
                _ENCOUNTER_KEY,
            )
        )
        affected_patients = (
            filter_by_class(union_all(incoming, existing), "inpatient")
            .select("patient_id")
            .distinct()
        )
        affected_stays = matching(
            fact.read(where=INPATIENT_FILTER),
            materialize(affected_patients),
            ["patient_id"],
        )
        related_stays = materialize(
            not_matching(affected_stays, update_keys, _ENCOUNTER_KEY)
        )
        recomputed = fact_encounters(
            incoming.unionByName(related_stays.select(*FACT_INPUT_COLUMNS))
        )
        return cls(
            fact,
            materialize(
                row_changes(
                    existing.unionByName(related_stays), recomputed, _ENCOUNTER_KEY
                )
            ),
        )

    def side(self, name: str) -> DataFrame:
        """Return the before (`old`) or after (`new`) images of the changed fact rows."""
        return self.rows.filter(f"{name} IS NOT NULL").select(
            *_ENCOUNTER_KEY, f"{name}.*"
        )

    def touched(self) -> DataFrame:
        """Return the union of the before and after images."""
        return union_all(self.side("old"), self.side("new"))

    def preview(self, fact_subset: DataFrame) -> DataFrame:
        """Return `fact_subset` with changed rows removed and every after image in the change set appended."""
        return union_all(
            not_matching(fact_subset, self.rows, _ENCOUNTER_KEY), self.side("new")
        )

    def apply(self) -> None:
        """Upsert the changes by rewriting the affected partitions. The result matches a full rebuild."""
        self.fact.upsert(
            self.side("new"),
            self.rows.select(*_ENCOUNTER_KEY),
            self.fact.partitions_of(self.touched()),
        )

    def report(self) -> DataFrame:
        """Return each row's change type, with its old and new claim cost and readmission flag."""
        return self.rows.selectExpr(
            "encounter_id",
            "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END AS change",
            *(
                f"{side}.{column} AS {side}_{column}"
                for column in ("total_claim_cost", "readmitted_30d")
                for side in ("old", "new")
            ),
        )

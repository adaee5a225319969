"""Streaming tables derived from raw encounter records, which may be late, duplicated or out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from carelake.analytics.readmissions import readmission_pairs
from carelake.functions.dates import utc_month, utc_year
from carelake.functions.text import is_in
from carelake.operators.grouping import aggregate
from carelake.operators.joins import lookup_join, matching, not_matching, union_all
from carelake.operators.quality import drop_null_rows
from carelake.plans.gold import (
    agg_utilization_monthly,
    filter_by_class,
    with_length_of_stay,
)
from carelake.plans.silver import (
    ENCOUNTER_FIELDS,
    REQUIRED_ENCOUNTER_FIELDS,
    validate_encounters,
)
from carelake.schemas import (
    INT,
    SILVER_SCHEMAS,
    SOURCE_COLUMNS,
    STAR_SCHEMAS,
    STRING,
    record,
)
from carelake.sources.scratch import materialize
from carelake.sources.table import PartitionedTable
from carelake.streaming.live_table import StreamingTable

_PARTITION_BY_YEAR = {"_year": utc_year("start_ts")}
_PATIENT_KEY = ("patient_id",)


def _build_silver_schema(*extra_columns: str) -> StructType:
    return StructType(
        [
            SILVER_SCHEMAS["encounters"][name]
            for name in (*REQUIRED_ENCOUNTER_FIELDS, *extra_columns)
        ]
    )


def _validate_batch(batch_df: DataFrame) -> DataFrame:
    return validate_encounters(batch_df.selectExpr("encounter_id AS id", "latest.*"))


def _get_affected_months(batch_df: DataFrame) -> set[str]:
    return {
        month
        for (month,) in batch_df.selectExpr("explode(months)").distinct().collect()
    }


def _get_year_partitions(months: set[str]) -> set[str]:
    return {f"_year={int(month.rpartition('-')[0])}" for month in months}


class _EncounterStreamingTable(StreamingTable):
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Keep the `latest` record per ID, even if invalid, so an older record can't restore a voided encounter.

        `months` (every start month seen) and `was_stay` (whether it was ever inpatient) identify where its
        previous row may be stored, so a micro-batch can find the rows to replace without a table scan.
        """
        return aggregate(
            drop_null_rows(stream_df, ["id"]).withColumnRenamed("id", "encounter_id"),
            ["encounter_id"],
            latest=f"max(struct(ingest_date, {', '.join(SOURCE_COLUMNS['encounters'][1:])}))",
            months=f"collect_set({utc_month(ENCOUNTER_FIELDS['start_ts'])})",
            was_stay=f"bool_or({ENCOUNTER_FIELDS['encounter_class']} = 'inpatient')",
        )


class StreamingEncounters(_EncounterStreamingTable):
    """Silver encounters. A newer record replaces an encounter, or deletes it if that record is incomplete."""

    schema = SILVER_SCHEMAS["encounters"]
    layout = _PARTITION_BY_YEAR
    clustered_by = _PATIENT_KEY

    def apply(self, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        self.table.upsert(
            _validate_batch(batch_df),
            batch_df.select("encounter_id"),
            _get_year_partitions(_get_affected_months(batch_df)),
        )


class StreamingReadmissions(_EncounterStreamingTable):
    """30-day readmissions, recomputed for the patients whose inpatient stays are affected by a micro-batch."""

    schema = record(
        encounter_id=STRING,
        patient_id=STRING,
        provider_id=STRING,
        next_encounter_id=STRING,
        next_provider_id=STRING,
        gap_days=INT,
    )
    layout = _PARTITION_BY_YEAR
    clustered_by = _PATIENT_KEY

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        stays_schema = _build_silver_schema("provider_id", "stop_ts", "encounter_class")
        self.stays = PartitionedTable(
            spark, f"{folder}/stays", stays_schema, _PARTITION_BY_YEAR, _PATIENT_KEY
        )

    def apply(self, batch_df: DataFrame) -> None:
        updates_df = materialize(batch_df.filter("was_stay"))
        keys_df = updates_df.select("encounter_id")
        incoming_df = filter_by_class(_validate_batch(updates_df), "inpatient").select(
            *self.stays.schema.names
        )
        partitions = _get_year_partitions(_get_affected_months(updates_df))
        replaced_df = matching(self.stays.read(partitions), keys_df, keys_df.columns)
        patient_ids_df = materialize(
            union_all(incoming_df, replaced_df).select("patient_id").distinct()
        )
        unchanged_df = not_matching(
            lookup_join(self.stays.read(), patient_ids_df, "patient_id", "semi"),
            keys_df,
            keys_df.columns,
        )
        stays_df = materialize(union_all(incoming_df, unchanged_df))

        # Write the stays last, so a retried micro-batch can still find the patients whose stays it replaces.
        pairs_df = readmission_pairs(
            stays_df, more=[f"string({_PARTITION_BY_YEAR['_year']}) AS _year"]
        )
        self.table.upsert(
            pairs_df, patient_ids_df, partitions | self.stays.partitions_of(stays_df)
        )
        self.stays.upsert(incoming_df, keys_df, partitions)


class StreamingUtilization(_EncounterStreamingTable):
    """Monthly utilization. Months affected by a micro-batch are re-aggregated from a narrow copy of their rows."""

    schema = STAR_SCHEMAS["agg_utilization_monthly"]

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        encounters_schema = _build_silver_schema(
            "stop_ts", "encounter_class", "total_claim_cost"
        )
        self.members = PartitionedTable(
            spark,
            f"{folder}/members",
            encounters_schema,
            _PARTITION_BY_YEAR,
            _PATIENT_KEY,
        )

    def apply(self, batch_df: DataFrame) -> None:
        batch_df = materialize(batch_df)
        months = _get_affected_months(batch_df)
        partitions = _get_year_partitions(months)
        incoming_df = _validate_batch(batch_df).select(*self.members.schema.names)
        self.members.upsert(incoming_df, batch_df.select("encounter_id"), partitions)
        affected_df = self.members.read(
            partitions, is_in(utc_month("start_ts"), months)
        )
        unchanged_df = self.table.read(where=f"NOT {is_in('month', months)}")
        self.table.replace(
            union_all(
                unchanged_df, agg_utilization_monthly(with_length_of_stay(affected_df))
            )
        )

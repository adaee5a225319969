"""Point-in-time address lookups and patient identity resolution."""

from pyspark.sql import DataFrame

from carelake.operators.graph import connected_components
from carelake.operators.grouping import aggregate
from carelake.operators.joins import lookup_join
from carelake.operators.quality import drop_null_rows
from carelake.plans.silver import IDENTITY_DOCUMENT_COLUMNS, TRACKED_ADDRESS_COLUMNS


def encounter_address_as_of(encounters: DataFrame, history: DataFrame) -> DataFrame:
    """Join each encounter to the address version in effect at its start time.

    `match_kind` is `valid` for a point-in-time match, `earliest` if the encounter predates the patient's
    first version (used as a fallback), or `none` for an unknown patient.
    """
    versions = history.selectExpr(
        "patient_id",
        *TRACKED_ADDRESS_COLUMNS,
        "effective_from",
        "effective_to",
        "row_number() OVER (PARTITION BY patient_id ORDER BY effective_from) = 1 AS is_first",
    )
    as_of_condition = "(is_first OR effective_from <= start_ts) AND (effective_to IS NULL OR start_ts < effective_to)"
    return lookup_join(
        encounters, versions, "patient_id", condition=as_of_condition
    ).selectExpr(
        "encounter_id",
        "patient_id",
        "start_ts",
        """CASE WHEN effective_from IS NULL THEN 'none'
                WHEN start_ts < effective_from THEN 'earliest'
                ELSE 'valid' END AS match_kind""",
        *TRACKED_ADDRESS_COLUMNS,
        "effective_from",
    )


def patient_identity_clusters(raw_patients: DataFrame) -> DataFrame:
    """Map each patient ID to a `person_id`: the minimum ID transitively linked by shared identity documents.

    Document numbers with no digit from 1 to 9 are ignored as placeholders. Patients sharing a document are
    linked to its minimum patient ID rather than pairwise. Document numbers are excluded from the output.
    """
    records = drop_null_rows(raw_patients, ["id"])
    doc_exprs = ", ".join(
        f"IF({name} RLIKE '[1-9]', '{name}:' || {name}, NULL)"
        for name in IDENTITY_DOCUMENT_COLUMNS
    )
    docs = records.selectExpr("id", f"explode(array({doc_exprs})) AS document").filter(
        "document IS NOT NULL"
    )
    shared_docs = aggregate(
        docs, ["document"], first_holder="min(id)", last_holder="max(id)"
    ).filter("first_holder != last_holder")
    components = connected_components(
        lookup_join(docs, shared_docs, "document", "inner").distinct(),
        "id",
        "first_holder",
    )

    link_counts = aggregate(
        components, ["component AS person_id"], linked_ids="count(*)"
    )
    id_mapping = (
        records.selectExpr("id AS node")
        .distinct()
        .join(components, "node", "left")
        .selectExpr("node AS patient_id", "coalesce(component, node) AS person_id")
    )
    return lookup_join(id_mapping, link_counts, "person_id").selectExpr(
        "patient_id", "person_id", "coalesce(linked_ids, 0) + 1 AS person_size"
    )

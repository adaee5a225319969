WITH openers AS (
    SELECT * EXCLUDE (ingest_date), ingest_date::TIMESTAMP AS effective_from
    FROM patients_per_load
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (PARTITION BY patient_id ORDER BY ingest_date)
)
SELECT *, lead(effective_from) OVER (PARTITION BY patient_id ORDER BY effective_from) AS effective_to,
    effective_to IS NULL AS is_current
FROM openers

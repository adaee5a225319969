SELECT * EXCLUDE (ingest_date), TIMESTAMP '2026-01-01' AS effective_from, NULL::TIMESTAMP AS effective_to,
    true AS is_current
FROM patients_per_load
QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY patient_id)

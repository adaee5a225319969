SELECT id, patient, start_at, total_claim_cost, ingest_date,
    CASE WHEN id IS NULL THEN 'missing_id' WHEN recency > 1 THEN 'superseded'
         WHEN patient IS NULL THEN 'missing_patient' WHEN start_ts IS NULL THEN 'bad_start' END AS reason
FROM parsed_encounters WHERE reason IS NOT NULL

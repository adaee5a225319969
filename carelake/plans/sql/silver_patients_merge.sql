WITH newest AS (SELECT max(ingest_date) AS day FROM raw_patients),
stored AS (
    SELECT * FROM patients_per_load WHERE ingest_date < (SELECT day FROM newest)
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY patient_id)
), opened AS (
    SELECT * FROM patients_per_load ANTI JOIN stored USING (patient_id, row_hash)
    WHERE ingest_date = (SELECT day FROM newest)
)
SELECT stored.* EXCLUDE (ingest_date),
    (SELECT max(ingest_date) FROM raw_patients WHERE ingest_date < (SELECT day FROM newest))::TIMESTAMP
        AS effective_from,
    opened.ingest_date::TIMESTAMP AS effective_to, opened.ingest_date IS NULL AS is_current
FROM stored LEFT JOIN opened ON stored.patient_id = opened.patient_id
UNION ALL
SELECT * EXCLUDE (ingest_date), ingest_date::TIMESTAMP, NULL, true FROM opened

WITH newest AS (SELECT max(ingest_date) AS day FROM delivered_lines),
backfilled AS (
    SELECT * FROM patients_per_load WHERE ingest_date < (SELECT day FROM newest)
    QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY patient_id)
), opened AS (
    SELECT * FROM patients_per_load ANTI JOIN backfilled USING (patient_id, row_hash)
    WHERE ingest_date = (SELECT day FROM newest)
), patients AS (
    SELECT patient_id, coalesce(death_date, DATE '2026-01-01') AS until,
        CASE WHEN birth_date + INTERVAL 18 YEAR > until THEN '0-17'
             WHEN birth_date + INTERVAL 40 YEAR > until THEN '18-39'
             WHEN birth_date + INTERVAL 65 YEAR > until THEN '40-64' ELSE '65+' END AS age_group
    FROM (SELECT * FROM opened UNION ALL SELECT * FROM backfilled ANTI JOIN opened USING (patient_id))
)
SELECT payer_name, age_group, count(*) AS encounters, count(DISTINCT patient_id) AS patients,
    sum(total_claim_cost::DECIMAL(18, 6))::DOUBLE AS total_cost,
    count(*) FILTER (encounter_class = 'inpatient') AS inpatient_discharges,
    sum(readmitted_30d)::BIGINT AS readmissions
FROM gold_fact_encounters LEFT JOIN silver_payers USING (payer_id) LEFT JOIN patients USING (patient_id)
GROUP BY 1, 2

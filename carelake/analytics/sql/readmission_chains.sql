WITH numbered AS (
    SELECT *, sum(1 - readmitted_30d) OVER (PARTITION BY patient_id ORDER BY start_ts, encounter_id)
        - (1 - readmitted_30d) AS episode
    FROM gold_fact_encounters WHERE encounter_class = 'inpatient'
)
SELECT first(encounter_id ORDER BY start_ts, encounter_id) AS first_encounter_id,
    last(encounter_id ORDER BY start_ts, encounter_id) AS last_encounter_id, patient_id,
    min(start_ts) AS start_ts, max(stop_ts) AS stop_ts, count(*) AS stays,
    sum(total_claim_cost::DECIMAL(18, 6))::DOUBLE AS total_cost
FROM numbered GROUP BY patient_id, episode

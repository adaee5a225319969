-- Each inpatient stay with the patient's next one.
SELECT *, lead(encounter_id) OVER in_order AS next_encounter_id, lead(provider_id) OVER in_order AS next_provider_id,
    lead(total_claim_cost) OVER in_order AS next_claim,
    (lead(start_ts::DATE) OVER in_order - stop_ts::DATE)::INT AS gap_days
FROM silver_encounters WHERE encounter_class = 'inpatient'
WINDOW in_order AS (PARTITION BY patient_id ORDER BY start_ts, encounter_id)

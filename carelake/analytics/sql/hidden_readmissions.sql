SELECT encounter_id, person_id, patient_id, lead(encounter_id) OVER in_order AS next_encounter_id,
    lead(patient_id) OVER in_order AS next_patient_id,
    (lead(start_ts::DATE) OVER in_order - stop_ts::DATE)::INT AS gap_days
FROM gold_fact_encounters JOIN patient_identity_clusters USING (patient_id)
WHERE encounter_class = 'inpatient'
WINDOW in_order AS (PARTITION BY person_id ORDER BY start_ts, encounter_id)
QUALIFY readmitted_30d = 0 AND gap_days BETWEEN 0 AND 30

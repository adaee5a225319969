SELECT s.encounter_id, s.patient_id, s.readmitted_30d, v.encounter_id AS followup_encounter_id,
    (v.start_ts::DATE - s.stop_ts::DATE)::INT AS days_to_followup
FROM gold_fact_encounters s
LEFT JOIN (SELECT * FROM silver_encounters WHERE encounter_class IN ('outpatient', 'ambulatory', 'wellness')) v
    ON v.patient_id = s.patient_id AND v.start_ts >= s.stop_ts
WHERE s.encounter_class = 'inpatient' AND s.stop_ts IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY s.encounter_id ORDER BY v.start_ts, v.encounter_id) = 1

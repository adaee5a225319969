SELECT encounter_id, patient_id, provider_id, next_encounter_id, next_provider_id, gap_days
FROM consecutive_stays WHERE gap_days BETWEEN 0 AND 30

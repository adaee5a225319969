SELECT encounter_id, patient_id, start_ts,
    CASE WHEN effective_from <= start_ts THEN 'valid' WHEN effective_from > start_ts THEN 'earliest' ELSE 'none' END
        AS match_kind,
    city, state, zip, effective_from
FROM silver_encounters LEFT JOIN silver_patients_history USING (patient_id)
QUALIFY row_number() OVER (PARTITION BY encounter_id
    ORDER BY CASE WHEN effective_from <= start_ts THEN effective_from END DESC, effective_from) = 1

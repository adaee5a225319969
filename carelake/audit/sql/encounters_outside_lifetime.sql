SELECT encounter_id, patient_id, start_ts,
    CASE WHEN start_ts::DATE < birth_date THEN 'before_birth' WHEN start_ts::DATE > death_date THEN 'after_death' END
        AS finding,
    abs(start_ts::DATE - if(finding = 'before_birth', birth_date, death_date))::INT AS days_outside
FROM silver_encounters JOIN silver_patients_first_load USING (patient_id)
WHERE finding IS NOT NULL

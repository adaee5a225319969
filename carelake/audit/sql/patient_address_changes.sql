SELECT was.patient_id, was.city AS old_city, was.state AS old_state, was.zip AS old_zip,
    was.effective_from AS old_since, now.city AS new_city, now.state AS new_state, now.zip AS new_zip
FROM silver_patients_history was
JOIN silver_patients_history now ON now.patient_id = was.patient_id AND now.effective_from = was.effective_to
WHERE was.effective_to = (SELECT max(ingest_date) FROM raw_patients)

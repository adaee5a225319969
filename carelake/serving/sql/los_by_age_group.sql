SELECT age_group, count(*) AS stays,
    sum(length_of_stay_days::DECIMAL(18, 2)) / count(length_of_stay_days) AS avg_los_days
FROM gold_fact_encounters JOIN gold_dim_patient USING (patient_id)
WHERE encounter_class = 'inpatient'
GROUP BY 1

WITH inpatient AS (SELECT * FROM gold_fact_encounters WHERE encounter_class = 'inpatient')
SELECT snomed_code, count(*) AS stays, sum(readmitted_30d)::BIGINT AS readmissions,
    readmissions / stays AS readmission_rate,
    readmission_rate / (SELECT nullif(sum(readmitted_30d), 0) / count(*) FROM inpatient) AS rate_ratio,
    sum(length_of_stay_days::DECIMAL(18, 2)) / count(length_of_stay_days) AS avg_los_days
FROM inpatient JOIN (SELECT DISTINCT encounter_id, snomed_code FROM silver_conditions) USING (encounter_id)
WHERE snomed_code IS NOT NULL
GROUP BY 1

WITH rated AS (
    SELECT organization_id, readmitted_30d, avg(readmitted_30d) OVER (PARTITION BY age_group, gender) AS rate
    FROM gold_fact_encounters LEFT JOIN gold_dim_patient USING (patient_id)
    WHERE encounter_class = 'inpatient'
)
SELECT organization_id, count(*) AS discharges, sum(readmitted_30d)::BIGINT AS observed, sum(rate) AS expected,
    observed / nullif(expected, 0) AS observed_to_expected
FROM rated GROUP BY 1

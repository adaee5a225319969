SELECT provider_name, count(*) AS discharges, sum(readmitted_30d) / count(*) AS readmission_rate
FROM gold_fact_encounters JOIN silver_providers USING (provider_id)
WHERE encounter_class = 'inpatient'
GROUP BY 1 HAVING discharges >= 20 ORDER BY readmission_rate DESC, provider_name

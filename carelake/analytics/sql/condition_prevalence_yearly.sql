WITH spells AS (
    SELECT *, year(min(start_date) OVER (PARTITION BY patient_id, snomed_code)) AS onset
    FROM silver_conditions
    WHERE patient_id IS NOT NULL AND snomed_code IS NOT NULL AND start_date <= coalesce(stop_date, start_date)
)
SELECT snomed_code, y::INT AS year, count(DISTINCT patient_id) AS active_patients,
    count(DISTINCT patient_id) FILTER (onset = y) AS new_patients
FROM spells JOIN range(2010, 2026) AS years(y) ON y BETWEEN year(start_date) AND coalesce(year(stop_date), 9999)
GROUP BY 1, 2

WITH aged AS (
    SELECT *, coalesce(death_date, DATE '2026-01-01') AS until, year(until) - year(birth_date) AS years,
        years - (birth_date + to_years(years::INT) > until)::INT AS age
    FROM silver_patients_history WHERE is_current
)
SELECT patient_id, gender, race, ethnicity, city, state, age,
    CASE WHEN age < 18 THEN '0-17' WHEN age < 40 THEN '18-39' WHEN age < 65 THEN '40-64' ELSE '65+' END AS age_group,
    income, death_date IS NOT NULL AS is_deceased
FROM aged

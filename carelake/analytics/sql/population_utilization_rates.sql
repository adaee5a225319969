WITH member_months AS (
    SELECT patient_id, gender, first_day, date_sub('year', birth_date, first_day::DATE) AS age
    FROM silver_patients_first_load,
        generate_series(TIMESTAMP '2010-01-01', TIMESTAMP '2025-12-01', INTERVAL 1 MONTH) AS months(first_day)
    WHERE first_day >= date_trunc('month', birth_date) AND (death_date IS NULL OR first_day <= death_date)
)
SELECT strftime(first_day, '%Y-%m') AS month,
    CASE WHEN age < 18 THEN '0-17' WHEN age < 40 THEN '18-39' WHEN age < 65 THEN '40-64' ELSE '65+' END AS age_group,
    gender, count(DISTINCT m.patient_id) AS members, count(encounter_id) AS encounters,
    count(*) FILTER (encounter_class = 'inpatient') AS inpatient_stays,
    count(*) FILTER (encounter_class = 'emergency') AS er_visits,
    coalesce(sum(total_claim_cost::DECIMAL(18, 6)), 0)::DOUBLE AS total_cost, total_cost / members AS cost_per_member,
    12000 * inpatient_stays / members AS stays_per_1000, 12000 * er_visits / members AS er_visits_per_1000
FROM member_months m
LEFT JOIN silver_encounters e ON e.patient_id = m.patient_id AND date_trunc('month', start_ts) = first_day
GROUP BY 1, 2, 3

-- The twelve measures and the cost a year earlier, for every cell of the dashboards that compare two years.
WITH women AS (
    SELECT f.*, start_ts::DATE AS day, encounter_class IN ('inpatient', 'outpatient', 'urgentcare') AS wanted
    FROM gold_fact_encounters f JOIN gold_dim_patient USING (patient_id) WHERE gender = 'F'
), dated AS (
    SELECT *, false AS prior, year(day) AS y FROM women WHERE day BETWEEN '2015-02-15' AND '2025-08-20'
    UNION ALL SELECT *, true, year(day) + 1 FROM women WHERE day BETWEEN '2014-02-15' AND '2024-08-20'
), matrix_rows AS (
    SELECT DISTINCT unnest([['total'], ['year', y::VARCHAR], ['class', y::VARCHAR, encounter_class],
        ['month', y::VARCHAR, encounter_class, month(day)::VARCHAR]]) AS cell
    FROM dated WHERE wanted UNION SELECT ['total']
), days AS (
    SELECT DISTINCT ingest_date AS as_of FROM raw_encounters
), banded AS (
    SELECT patient_id, as_of, coalesce(death_date, as_of) AS until, year(until) - year(birth_date) AS years,
        years - (birth_date + to_years(years::INT) > until)::INT AS age,
        CASE WHEN age < 18 THEN '0-17' WHEN age < 40 THEN '18-39' WHEN age < 65 THEN '40-64' ELSE '65+' END AS band
    FROM silver_patients_history, days WHERE is_current
), members AS (
    SELECT 'matrix' AS dashboard, cell, wanted AND coalesce(cell[3], encounter_class) = encounter_class AS chosen, f.*
    FROM matrix_rows LEFT JOIN dated f
        ON coalesce(cell[2]::INT, y) = y AND coalesce(cell[4]::INT, month(day)) = month(day)
    UNION ALL BY NAME
    SELECT 'as of' AS dashboard, [d.as_of::VARCHAR, band] AS cell, true AS chosen,
        start_ts < d.as_of - INTERVAL 1 YEAR AS prior, f.*
    FROM gold_fact_encounters f JOIN days d ON start_ts >= as_of - INTERVAL 2 YEAR AND start_ts < as_of
    LEFT JOIN banded b ON b.patient_id = f.patient_id AND b.as_of = d.as_of WHERE year(start_ts) BETWEEN 2010 AND 2030
    UNION ALL BY NAME SELECT 'as of' AS dashboard, [as_of::VARCHAR, band] AS cell, true AS is_patient FROM banded
), sums AS (
    SELECT dashboard, cell, count(is_patient) AS known_patients,
        nullif(count(*) FILTER (chosen AND NOT prior), 0) AS encounters,
        nullif(count(DISTINCT patient_id) FILTER (chosen AND NOT prior), 0) AS patients,
        (sum(total_claim_cost::DECIMAL(18, 6)) FILTER (chosen AND NOT prior))::DOUBLE AS claimed,
        (sum(total_claim_cost::DECIMAL(18, 6)) FILTER (chosen AND prior))::DOUBLE AS prior_cost,
        (sum(payer_coverage::DECIMAL(18, 6)) FILTER (chosen AND NOT prior))::DOUBLE AS covered,
        (sum(readmitted_30d) FILTER (chosen AND NOT prior))::BIGINT AS readmissions,
        nullif(count(*) FILTER (encounter_class = 'inpatient' AND NOT prior), 0) AS stays,
        avg(length_of_stay_days::DECIMAL(18, 2)) FILTER (encounter_class = 'inpatient' AND NOT prior) AS mean_stay,
        nullif(count(*) FILTER (encounter_class = 'emergency' AND NOT prior), 0) AS er_visits
    FROM members GROUP BY 1, 2
)
SELECT dashboard, cell, known_patients, encounters AS total_encounters, patients AS unique_patients,
    encounters / patients AS visits_per_patient, claimed AS total_claim_cost,
    claimed / encounters AS avg_cost_per_encounter, covered / nullif(claimed, 0) AS payer_coverage_pct,
    stays AS inpatient_discharges, readmissions AS readmissions_30d, readmissions / stays AS readmission_rate_30d,
    mean_stay AS avg_los_days, er_visits AS er_encounters, er_visits / encounters AS er_share_pct,
    prior_cost, (coalesce(claimed, 0) - prior_cost) / nullif(prior_cost, 0) AS cost_yoy_pct
FROM sums

-- The twelve measures for every cell of every dashboard; a cell is named by up to four labels.
WITH facts AS (
    SELECT s.*, payer_coverage, d.provider_id AS known_provider_id
    FROM star_join s JOIN silver_encounters USING (encounter_id)
    LEFT JOIN silver_providers d ON d.provider_id = s.provider_id
), members AS (
    SELECT 'overall' AS dashboard, []::VARCHAR[] AS cell, true AS selected, * FROM facts
    UNION ALL SELECT 'demographics', [patient_state, age_group, gender, race], true, * FROM facts
    UNION ALL SELECT 'provider', [known_provider_id, provider_name, specialty], true, * FROM facts
    UNION ALL SELECT 'year', [year]::VARCHAR[], true, * FROM facts
    UNION ALL SELECT 'quarter', [year, quarter]::VARCHAR[], true, * FROM facts
    UNION ALL SELECT 'month', [year, quarter, month]::VARCHAR[], true, * FROM facts
    UNION ALL SELECT 'sliced', [payer_name], encounter_class IN ('outpatient', 'urgentcare'), *
        FROM facts WHERE year = 2025
    UNION ALL SELECT 'class', [c.year::VARCHAR, c.encounter_class],
            f.encounter_class IS NOT DISTINCT FROM c.encounter_class, f.*
        FROM (SELECT DISTINCT year, encounter_class FROM facts) c JOIN facts f ON f.year IS NOT DISTINCT FROM c.year
    UNION ALL BY NAME SELECT 'overall' AS dashboard, []::VARCHAR[] AS cell, false AS selected
), sums AS (
    SELECT dashboard, cell, nullif(count(*) FILTER (selected), 0) AS encounters,
        nullif(count(DISTINCT patient_id) FILTER (selected), 0) AS patients,
        (sum(total_claim_cost::DECIMAL(18, 6)) FILTER (selected))::DOUBLE AS claimed,
        (sum(payer_coverage::DECIMAL(18, 6)) FILTER (selected))::DOUBLE AS covered,
        (sum(readmitted_30d) FILTER (selected))::BIGINT AS readmissions,
        nullif(count(*) FILTER (encounter_class = 'inpatient'), 0) AS stays,
        sum(length_of_stay_days::DECIMAL(18, 2)) FILTER (encounter_class = 'inpatient')
            / count(length_of_stay_days) FILTER (encounter_class = 'inpatient') AS mean_stay,
        nullif(count(*) FILTER (encounter_class = 'emergency'), 0) AS er_visits
    FROM members GROUP BY 1, 2
)
SELECT dashboard, cell, encounters AS total_encounters, patients AS unique_patients,
    encounters / patients AS visits_per_patient, claimed AS total_claim_cost,
    claimed / encounters AS avg_cost_per_encounter, covered / nullif(claimed, 0) AS payer_coverage_pct,
    stays AS inpatient_discharges, readmissions AS readmissions_30d, readmissions / stays AS readmission_rate_30d,
    mean_stay AS avg_los_days, er_visits AS er_encounters, er_visits / encounters AS er_share_pct
FROM sums

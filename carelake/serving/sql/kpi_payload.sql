SELECT section, position, month, encounter_class, condition_desc, encounters, patients, total_cost, avg_los_days,
    avg_cost_per_encounter, readmission_rate
FROM (
    SELECT 'monthly_utilization' AS section, * FROM recent_utilization
    UNION ALL BY NAME SELECT 'top_conditions_by_cost' AS section, * FROM top_conditions
    UNION ALL BY NAME SELECT 'overall_30d_readmission_rate' AS section, 1 AS position, *
        FROM overall_readmission_rate
)

WITH pointers(child_table, child_column, id, known) AS (
    SELECT 'encounters', 'patient_id', patient_id, patient_id IN (SELECT id FROM raw_patients) FROM silver_encounters
    UNION ALL SELECT 'encounters', 'provider_id', provider_id, provider_id IN (SELECT id FROM raw_providers)
        FROM silver_encounters
    UNION ALL SELECT 'encounters', 'payer_id', payer_id, payer_id IN (SELECT id FROM raw_payers)
        FROM silver_encounters
    UNION ALL SELECT 'conditions', 'patient_id', patient_id, patient_id IN (SELECT id FROM raw_patients)
        FROM silver_conditions
    UNION ALL SELECT 'conditions', 'encounter_id', encounter_id,
        encounter_id IN (SELECT encounter_id FROM silver_encounters) FROM silver_conditions
    UNION ALL SELECT 'procedures', 'patient_id', patient_id, patient_id IN (SELECT id FROM raw_patients)
        FROM silver_procedures
    UNION ALL SELECT 'procedures', 'encounter_id', encounter_id,
        encounter_id IN (SELECT encounter_id FROM silver_encounters) FROM silver_procedures
)
SELECT child_table, child_column, count(pointers.child_table) AS child_rows, child_rows - count(id) AS null_rows,
    count(id) FILTER (known IS NOT TRUE) AS orphan_rows, count(DISTINCT id) FILTER (known IS NOT TRUE) AS orphan_ids
FROM (VALUES ('encounters', 'patient_id'), ('encounters', 'provider_id'), ('encounters', 'payer_id'),
    ('conditions', 'patient_id'), ('conditions', 'encounter_id'), ('procedures', 'patient_id'),
    ('procedures', 'encounter_id')) AS audited(child_table, child_column)
LEFT JOIN pointers USING (child_table, child_column)
GROUP BY 1, 2

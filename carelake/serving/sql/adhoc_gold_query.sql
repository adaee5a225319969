SELECT 'plain' AS statement, (row_number() OVER (ORDER BY total_claim_cost DESC, encounter_id))::INT AS position,
    encounter_id AS id, total_claim_cost AS value
FROM silver_encounters QUALIFY position <= 100
UNION ALL
SELECT 'grouped', (row_number() OVER (ORDER BY count(*) DESC, patient_id))::INT AS position, patient_id, count(*)
FROM silver_encounters GROUP BY patient_id QUALIFY position <= 200

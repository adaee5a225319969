SELECT condition_desc, count(DISTINCT c.patient_id) AS patients, count(DISTINCT encounter_id) AS encounters,
    round(sum(total_claim_cost::DECIMAL(18, 6)), 2)::DOUBLE AS total_cost,
    round(sum(total_claim_cost::DECIMAL(18, 6)) * 100 / count(total_claim_cost))::BIGINT / 100
        AS avg_cost_per_encounter
FROM silver_conditions c JOIN silver_encounters USING (encounter_id)
GROUP BY 1

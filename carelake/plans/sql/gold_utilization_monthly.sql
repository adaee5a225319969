SELECT strftime(start_ts, '%Y-%m') AS month, encounter_class, count(*) AS encounters,
    count(DISTINCT patient_id) AS patients, round(sum(total_claim_cost::DECIMAL(18, 6)), 2)::DOUBLE AS total_cost,
    round(sum(length_of_stay_days::DECIMAL(18, 2)) * 100 / count(length_of_stay_days))::BIGINT / 100 AS avg_los_days
FROM gold_fact_encounters
GROUP BY 1, 2

SELECT procedure_code, encounter_class, count(*) AS procedure_lines, count(DISTINCT encounter_id) AS encounters,
    count(DISTINCT e.patient_id) AS patients, sum(p.base_cost::DECIMAL(18, 6))::DOUBLE AS total_cost,
    median(p.base_cost) AS median_cost
FROM silver_procedures p JOIN silver_encounters e USING (encounter_id)
GROUP BY 1, 2

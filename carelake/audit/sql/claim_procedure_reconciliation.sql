WITH lines AS (
    SELECT encounter, try_cast(regexp_extract(base_cost, '^ *([+-]?[0-9.]+) *$', 1) AS DECIMAL(18, 6)) AS cost
    FROM raw_procedures QUALIFY ingest_date = max(ingest_date) OVER (PARTITION BY encounter)
)
SELECT encounter_id, encounter_class, total_claim_cost, base_cost, count(encounter) AS procedure_lines,
    coalesce(sum(cost), 0)::DOUBLE AS procedure_cost,
    round(total_claim_cost::DECIMAL(18, 6) - base_cost::DECIMAL(18, 6) - coalesce(sum(cost), 0), 2)::DOUBLE
        AS unexplained
FROM silver_encounters LEFT JOIN lines ON encounter = encounter_id
GROUP BY 1, 2, 3, 4 HAVING unexplained != 0

WITH ranked AS (
    SELECT coalesce(sum(total_claim_cost::DECIMAL(18, 6)), 0) AS cost,
        ceil(100 * row_number() OVER (ORDER BY cost DESC, patient_id) / count(*) OVER ())::INT AS percentile
    FROM silver_encounters GROUP BY patient_id
)
SELECT percentile, count(*) AS patients, sum(cost)::DOUBLE AS total_cost, min(cost)::DOUBLE AS min_cost,
    sum(sum(cost)) OVER (ORDER BY percentile) / nullif(sum(sum(cost)) OVER (), 0) AS cumulative_share
FROM ranked GROUP BY 1

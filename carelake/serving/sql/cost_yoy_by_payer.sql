WITH months AS (
    SELECT payer_name, encounter_class, make_date(2025, month(start_ts), 1) AS month_start,
        sum(total_claim_cost::DECIMAL(18, 6)) FILTER (year(start_ts) = 2025) AS cost,
        sum(total_claim_cost::DECIMAL(18, 6)) FILTER (year(start_ts) = 2024) AS earlier
    FROM silver_encounters LEFT JOIN silver_payers USING (payer_id)
    WHERE year(start_ts) IN (2024, 2025)
    GROUP BY 1, 2, 3
)
SELECT payer_name, encounter_class, month_start, cost::DOUBLE AS total_cost, earlier::DOUBLE AS prior_cost,
    (coalesce(cost, 0) - earlier) / nullif(earlier, 0) AS cost_yoy_pct
FROM months

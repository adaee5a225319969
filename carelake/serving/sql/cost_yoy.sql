WITH periods AS (
    SELECT grain, date_trunc(grain, date)::DATE AS period_start, sum(total_claim_cost::DECIMAL(18, 6)) AS cost
    FROM (SELECT date, unnest(['year', 'quarter', 'month']) AS grain FROM calendar_days)
    LEFT JOIN silver_encounters ON start_ts::DATE = date
    GROUP BY 1, 2
)
SELECT p.grain, p.period_start, p.cost::DOUBLE AS total_cost, q.cost::DOUBLE AS prior_cost,
    (coalesce(p.cost, 0) - q.cost) / nullif(q.cost, 0) AS cost_yoy_pct
FROM periods p LEFT JOIN periods q ON q.grain = p.grain AND q.period_start = p.period_start - INTERVAL 1 YEAR

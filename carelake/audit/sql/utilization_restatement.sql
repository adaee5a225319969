WITH loads AS (SELECT DISTINCT ingest_date AS day FROM raw_encounters),
visible AS (
    SELECT * FROM loads JOIN parsed_encounters ON ingest_date <= day
    QUALIFY recency = min(recency) OVER (PARTITION BY day, id)
), states AS (
    SELECT day, strftime(start_ts, '%Y-%m') AS month, lower(encounterclass) AS encounter_class, count(*) AS n,
        coalesce(sum(claim::DECIMAL(18, 6)), 0) AS cost
    FROM visible WHERE id IS NOT NULL AND patient IS NOT NULL AND start_ts IS NOT NULL
    GROUP BY 1, 2, 3
), paired AS (
    SELECT day, month, encounter_class, n, cost, 0 AS n_before, 0 AS cost_before FROM states
    UNION ALL
    SELECT (SELECT min(day) FROM loads WHERE loads.day > states.day), month, encounter_class, 0, 0, n, cost FROM states
)
SELECT day AS ingest_date, month, encounter_class, sum(n)::BIGINT AS encounters, sum(cost)::DOUBLE AS total_cost,
    sum(n - n_before)::BIGINT AS encounters_change, sum(cost - cost_before)::DOUBLE AS cost_change
FROM paired WHERE day IS NOT NULL
GROUP BY 1, 2, 3 HAVING encounters_change != 0 OR cost_change != 0

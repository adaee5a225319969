WITH visits AS (
    SELECT *, lead(start_ts) OVER (PARTITION BY patient_id ORDER BY start_ts, encounter_id) AS next_start
    FROM silver_encounters WHERE encounter_class = 'emergency'
)
SELECT organization_id, count(*) AS er_visits,
    count(*) FILTER (next_start BETWEEN stop_ts AND stop_ts + INTERVAL 72 HOUR) AS return_visits,
    return_visits / er_visits AS return_rate
FROM visits WHERE stop_ts IS NOT NULL
GROUP BY 1

WITH visits AS (
    SELECT patient_id, start_ts::DATE AS day FROM silver_encounters WHERE encounter_class = 'emergency'
), counted AS (
    SELECT *, (SELECT count(*) FROM visits w
               WHERE w.patient_id = v.patient_id AND w.day BETWEEN v.day - 364 AND v.day) AS recent
    FROM visits v
)
SELECT patient_id, min(day) FILTER (recent >= 4) AS first_reached, max(recent) AS peak_visits,
    first(day ORDER BY recent DESC, day) AS peak_date, count(*) AS er_visits
FROM counted GROUP BY 1 HAVING peak_visits >= 4

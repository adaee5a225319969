SELECT *, (SELECT count(*) FROM gold_fact_encounters WHERE start_date_key = date_key) AS encounters
FROM calendar_days

SELECT year(start_ts)::INT AS year, count(*) AS er_encounters
FROM silver_encounters WHERE encounter_class = 'emergency'
GROUP BY 1

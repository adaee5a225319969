WITH stay_days AS (
    SELECT organization_id, start_ts::DATE AS came, stop_ts::DATE AS went,
        unnest(generate_series(came, went, INTERVAL 1 DAY))::DATE AS census_date
    FROM silver_encounters WHERE encounter_class = 'inpatient' AND stop_ts >= start_ts
)
SELECT organization_id, census_date, count(*) FILTER (came = census_date) AS admissions,
    count(*) FILTER (went = census_date) AS discharges, count(*) FILTER (went > census_date) AS occupied_beds
FROM stay_days WHERE year(census_date) BETWEEN 2010 AND 2030
GROUP BY 1, 2

SELECT provider_id, strftime(stop_ts, '%Y-%m') AS discharge_month, count(*) AS inpatient_discharges,
    sum(readmitted_30d)::BIGINT AS readmissions,
    round(readmissions * 10000 / inpatient_discharges) / 10000 AS readmission_rate
FROM gold_fact_encounters WHERE encounter_class = 'inpatient'
GROUP BY 1, 2

SELECT ingest_date, count(*) AS raw_rows, count(*) - count(id) AS missing_id_rows,
    count(*) - count(patient) AS missing_patient_rows, count(*) - count(start_ts) AS bad_start_rows,
    count(*) FILTER (claim < 0) AS negative_cost_rows, count(*) FILTER (stop_ts < start_ts) AS stop_before_start_rows
FROM parsed_encounters GROUP BY 1

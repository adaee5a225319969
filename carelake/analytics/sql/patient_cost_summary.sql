SELECT p.patient_id, age_group, count(encounter_id) AS encounters,
    count(*) FILTER (encounter_class = 'inpatient') AS inpatient_stays,
    count(*) FILTER (encounter_class = 'emergency') AS er_visits,
    coalesce(sum(readmitted_30d), 0)::BIGINT AS readmissions,
    coalesce(sum(total_claim_cost::DECIMAL(18, 6)), 0)::DOUBLE AS total_cost,
    coalesce(sum(patient_out_of_pocket::DECIMAL(18, 6)), 0)::DOUBLE AS out_of_pocket, max(start_ts) AS last_start_ts,
    (SELECT count(DISTINCT code) FROM raw_conditions WHERE patient = p.patient_id) AS conditions,
    (SELECT count(*) FROM raw_procedures WHERE patient = p.patient_id) AS procedure_lines
FROM gold_dim_patient p LEFT JOIN gold_fact_encounters f ON f.patient_id = p.patient_id
GROUP BY 1, 2

SELECT encounter_id, patient_id, provider_id, payer_id, organization_id, encounter_class, start_ts, stop_ts,
    strftime(start_ts, '%Y%m%d')::INT AS start_date_key,
    round((floor(epoch(stop_ts)) - floor(epoch(start_ts))) / 864)::BIGINT / 100 AS length_of_stay_days,
    base_cost, total_claim_cost, payer_coverage, total_claim_cost - payer_coverage AS patient_out_of_pocket,
    reason_desc,
    (encounter_id IN (SELECT encounter_id FROM consecutive_stays WHERE gap_days BETWEEN 0 AND 30))::INT
        AS readmitted_30d
FROM silver_encounters

SELECT id AS encounter_id, patient AS patient_id, provider AS provider_id, payer AS payer_id,
    organization AS organization_id, start_ts, stop_ts, lower(encounterclass) AS encounter_class,
    code AS encounter_code, description AS encounter_desc, base AS base_cost, claim AS total_claim_cost,
    coverage AS payer_coverage, reasoncode AS reason_code, reasondescription AS reason_desc,
    claim < 0 AS dq_negative_cost, stop_ts < start_ts AS dq_stop_before_start
FROM parsed_encounters
WHERE recency = 1 AND id IS NOT NULL AND patient IS NOT NULL AND start_ts IS NOT NULL

WITH earlier AS (
    SELECT * FROM parsed_encounters WHERE ingest_date < (SELECT max(ingest_date) FROM raw_encounters)
    QUALIFY recency = min(recency) OVER (PARTITION BY id)
), was AS (
    SELECT id AS encounter_id, claim,
        (patient, provider, payer, organization, lower(encounterclass), start_ts, stop_ts, base, claim, coverage,
            reasondescription) AS content,
        coalesce(lower(encounterclass) = 'inpatient' AND lead(start_ts::DATE) OVER (
            PARTITION BY patient, lower(encounterclass) ORDER BY start_ts, id) - stop_ts::DATE BETWEEN 0 AND 30,
            false)::INT AS flag
    FROM earlier WHERE id IS NOT NULL AND patient IS NOT NULL AND start_ts IS NOT NULL
), now AS (
    SELECT encounter_id, total_claim_cost AS claim, readmitted_30d AS flag,
        (patient_id, provider_id, payer_id, organization_id, encounter_class, start_ts, stop_ts, base_cost,
            total_claim_cost, payer_coverage, reason_desc) AS content
    FROM gold_fact_encounters
)
SELECT encounter_id,
    CASE WHEN was.flag IS NULL THEN 'insert' WHEN now.flag IS NULL THEN 'delete' ELSE 'update' END AS change,
    was.claim AS old_total_claim_cost, now.claim AS new_total_claim_cost,
    was.flag AS old_readmitted_30d, now.flag AS new_readmitted_30d
FROM was FULL JOIN now USING (encounter_id)
WHERE was.content IS DISTINCT FROM now.content OR was.flag != now.flag

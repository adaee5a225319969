WITH chosen AS (
    SELECT id, ingest_date, start_ts, [patient, provider, payer, organization, start_at, stop_at, encounterclass, code,
        description, base_encounter_cost, total_claim_cost, payer_coverage, reasoncode, reasondescription] AS text
    FROM parsed_encounters WHERE id IS NOT NULL
    QUALIFY recency = min(recency) OVER (PARTITION BY id, ingest_date)
), compared AS (
    SELECT *, lag(text) OVER (PARTITION BY id ORDER BY ingest_date) AS earlier FROM chosen
), loads AS (
    SELECT ingest_date, count(*) AS raw_rows, count(*) - count(id) AS null_id_rows,
        count(id) - count(DISTINCT id) AS extra_rows, lag(ingest_date) OVER (ORDER BY ingest_date) AS previous
    FROM raw_encounters GROUP BY 1
)
SELECT ingest_date, raw_rows, null_id_rows, extra_rows, count(id) FILTER (earlier IS NULL) AS new_ids,
    count(earlier) FILTER (earlier IS DISTINCT FROM text) AS changed_ids,
    count(earlier) FILTER (earlier IS NOT DISTINCT FROM text) AS unchanged_ids,
    count(id) FILTER (earlier IS NULL AND start_ts::DATE < previous) AS late_ids
FROM loads LEFT JOIN compared USING (ingest_date)
GROUP BY 1, 2, 3, 4

-- Every delivered encounter row, as text and as typed, with its rank among the rows of its id.
WITH spelled AS (
    SELECT *, list_transform([trim(start_at, ' '), trim(stop_at, ' ')], lambda t: CASE
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d') THEN t || ' 00:00:00Z'
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?') THEN t || 'Z'
        WHEN regexp_full_match(t, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)') THEN t
    END) AS times,
    list_transform([base_encounter_cost, total_claim_cost, payer_coverage], lambda a:
        try_cast(regexp_extract(a, '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE)) AS amounts
    FROM raw_encounters
)
SELECT * EXCLUDE (times, amounts),
    make_timestamp(epoch_us(try_cast(times[1] AS TIMESTAMPTZ))) AS start_ts,
    make_timestamp(epoch_us(try_cast(times[2] AS TIMESTAMPTZ))) AS stop_ts,
    amounts[1] AS base, amounts[2] AS claim, amounts[3] AS coverage,
    row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, patient DESC, provider DESC, payer DESC,
        organization DESC, start_at DESC, stop_at DESC, encounterclass DESC, code DESC, description DESC,
        base_encounter_cost DESC, total_claim_cost DESC, payer_coverage DESC, reasoncode DESC,
        reasondescription DESC) AS recency
FROM spelled

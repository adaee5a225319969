WITH layouts AS (
    SELECT table_name, string_split(header, ' ') AS names FROM (VALUES
        ('patients', 'id birthdate deathdate ssn drivers passport first_name last_name gender race ethnicity '
            || 'marital address city state county zip income healthcare_expenses healthcare_coverage'),
        ('encounters', 'id patient provider payer organization start_at stop_at encounterclass code description '
            || 'base_encounter_cost total_claim_cost payer_coverage reasoncode reasondescription'),
        ('conditions', 'patient encounter code description start_at stop_at'),
        ('providers', 'id organization provider_name speciality city state'),
        ('payers', 'id payer_name'),
        ('procedures', 'patient encounter code description base_cost')) AS headers(table_name, header)
), texts AS (
    SELECT table_name, ingest_date, unnest(names) AS column_name, unnest(cells) AS text
    FROM layouts LEFT JOIN delivered_lines USING (table_name)
), judged AS (
    SELECT *, CASE
        WHEN table_name = 'encounters' AND column_name IN ('start_at', 'stop_at') THEN
            regexp_full_match(text, ' *\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?)? *')
            AND try_cast(trim(text) AS TIMESTAMPTZ) IS NOT NULL
        WHEN column_name IN ('start_at', 'stop_at', 'birthdate', 'deathdate') THEN
            try_cast(regexp_extract(text, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) IS NOT NULL
        WHEN regexp_matches(column_name, 'cost|coverage|expenses|income') THEN
            try_cast(regexp_extract(text, '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE) IS NOT NULL
    END AS readable
    FROM texts
)
SELECT table_name, column_name, count(ingest_date) AS row_count, row_count - count(text) AS null_values,
    count(DISTINCT text) AS distinct_values, max(length(text))::INT AS max_length,
    sum((NOT readable)::INT * (text IS NOT NULL)::INT)::BIGINT AS unreadable_values
FROM judged GROUP BY 1, 2

WITH folders AS (
    SELECT unnest(['patients', 'encounters', 'conditions', 'providers', 'payers', 'procedures']) AS table_name,
        ingest_date
    FROM (SELECT DISTINCT ingest_date FROM delivered_lines)
)
SELECT table_name, ingest_date, count(cells) AS row_count,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    coalesce(sum(length(array_to_string(cells, ''))), 0)::BIGINT AS char_count
FROM folders LEFT JOIN delivered_lines USING (table_name, ingest_date)
GROUP BY 1, 2

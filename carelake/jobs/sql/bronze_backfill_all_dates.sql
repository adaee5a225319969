SELECT table_name, ingest_date AS source_date, 'all' AS run_date, TIMESTAMP '2026-01-01' AS ingest_ts,
    count(*) AS row_count, count(DISTINCT cells) AS distinct_rows
FROM delivered_lines
GROUP BY 1, 2

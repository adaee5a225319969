SELECT table_name, row_count, coalesce(nulls, 0)::BIGINT AS null_cells
FROM (
    SELECT 'patients', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_patients_first_load)
    UNION ALL SELECT 'encounters', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_encounters)
    UNION ALL SELECT 'conditions', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_conditions)
    UNION ALL SELECT 'providers', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_providers)
    UNION ALL SELECT 'payers', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_payers)
    UNION ALL SELECT 'procedures', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_procedures)
    UNION ALL SELECT 'dq_summary', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_dq_summary)
) AS sizes(table_name, row_count, nulls)

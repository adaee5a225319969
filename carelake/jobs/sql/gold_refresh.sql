SELECT table_name, row_count, coalesce(nulls, 0)::BIGINT AS null_cells
FROM (
    SELECT 'dim_date', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM calendar_days)
    UNION ALL SELECT 'dim_patient', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM gold_dim_patient)
    UNION ALL SELECT 'dim_provider', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_providers)
    UNION ALL SELECT 'dim_payer', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM silver_payers)
    UNION ALL SELECT 'fact_encounters', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM gold_fact_encounters)
    UNION ALL SELECT 'agg_readmission_30d', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM gold_readmission_30d)
    UNION ALL SELECT 'agg_cost_by_condition', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM gold_cost_by_condition)
    UNION ALL SELECT 'agg_utilization_monthly', count(*), sum(list_sum([*COLUMNS(*)]))
    FROM (SELECT (COLUMNS(*) IS NULL)::INT FROM gold_utilization_monthly)
) AS sizes(table_name, row_count, nulls)

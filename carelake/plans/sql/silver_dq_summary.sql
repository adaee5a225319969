SELECT count(*) AS "rows", sum(dq_negative_cost::INT)::BIGINT AS negative_cost_rows,
    sum(dq_stop_before_start::INT)::BIGINT AS stop_before_start_rows
FROM silver_encounters

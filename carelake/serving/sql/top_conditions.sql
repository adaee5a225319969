SELECT (row_number() OVER (ORDER BY total_cost DESC, condition_desc))::INT AS position, *
FROM gold_cost_by_condition QUALIFY position <= 10

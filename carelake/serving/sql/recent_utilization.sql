SELECT (row_number() OVER (ORDER BY month DESC, encounter_class))::INT AS position, *
FROM gold_utilization_monthly QUALIFY position <= 24

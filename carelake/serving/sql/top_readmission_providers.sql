SELECT (row_number() OVER (ORDER BY readmission_rate DESC, provider_name))::INT AS position, *
FROM provider_readmission_rates QUALIFY position <= 10

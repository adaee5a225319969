SELECT payer_name, count(*) AS encounters, sum(total_claim_cost::DECIMAL(18, 6))::DOUBLE AS total_cost
FROM silver_encounters JOIN silver_payers USING (payer_id)
GROUP BY 1 ORDER BY total_cost DESC, payer_name

SELECT * FROM cost_by_payer ORDER BY round(total_cost, 2) DESC, payer_name LIMIT 1

SELECT id AS payer_id, payer_name
FROM raw_payers
QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, payer_name DESC) = 1

SELECT DISTINCT patient, code FROM raw_conditions WHERE patient IS NOT NULL AND code IS NOT NULL

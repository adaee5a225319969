-- Every row of the six source tables as a list of cells.
SELECT 'patients' AS table_name, ingest_date, [*COLUMNS(* EXCLUDE (ingest_date))] AS cells FROM raw_patients
UNION ALL SELECT 'encounters', ingest_date, [*COLUMNS(* EXCLUDE (ingest_date))] FROM raw_encounters
UNION ALL SELECT 'conditions', ingest_date, [*COLUMNS(* EXCLUDE (ingest_date))] FROM raw_conditions
UNION ALL SELECT 'providers', ingest_date, [*COLUMNS(* EXCLUDE (ingest_date))] FROM raw_providers
UNION ALL SELECT 'payers', ingest_date, [*COLUMNS(* EXCLUDE (ingest_date))] FROM raw_payers
UNION ALL SELECT 'procedures', ingest_date, [*COLUMNS(* EXCLUDE (ingest_date))] FROM raw_procedures

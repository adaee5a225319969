SELECT patient AS patient_id, encounter AS encounter_id, code AS snomed_code, description AS condition_desc,
    try_cast(regexp_extract(start_at, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS start_date,
    try_cast(regexp_extract(stop_at, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS stop_date
FROM raw_conditions
QUALIFY row_number() OVER (PARTITION BY patient, encounter, code
    ORDER BY ingest_date DESC, description DESC, start_at DESC, stop_at DESC) = 1

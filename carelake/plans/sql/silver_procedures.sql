SELECT patient AS patient_id, encounter AS encounter_id, code AS procedure_code, description AS procedure_desc,
    try_cast(regexp_extract(base_cost, '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE) AS base_cost
FROM raw_procedures

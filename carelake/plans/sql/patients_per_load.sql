-- Each patient's cleaned record in each load.
WITH chosen AS (
    SELECT * FROM raw_patients WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, ingest_date ORDER BY birthdate DESC, deathdate DESC, ssn DESC,
        drivers DESC, passport DESC, first_name DESC, last_name DESC, gender DESC, race DESC, ethnicity DESC,
        marital DESC, address DESC, city DESC, state DESC, county DESC, zip DESC, income DESC,
        healthcare_expenses DESC, healthcare_coverage DESC) = 1
), cleaned AS (
    SELECT id AS patient_id,
        try_cast(regexp_extract(birthdate, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS birth_date,
        try_cast(regexp_extract(deathdate, '^ *(\d{4}-\d\d-\d\d) *$', 1) AS DATE) AS death_date,
        sha256(concat_ws(' ', first_name, last_name)) AS name_hash, upper(gender) AS gender,
        race, ethnicity, marital,
        array_to_string(list_transform(string_split(lower(city), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS city,
        upper(state) AS state, county, zip,
        try_cast(regexp_extract(income, '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE) AS income,
        try_cast(regexp_extract(healthcare_expenses, '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE) AS healthcare_expenses,
        try_cast(regexp_extract(healthcare_coverage, '^ *([+-]?[0-9.]+) *$', 1) AS DOUBLE) AS healthcare_coverage,
        ingest_date
    FROM chosen
)
SELECT *, sha256(concat_ws('||', city, state, zip)) AS row_hash FROM cleaned

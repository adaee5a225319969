WITH RECURSIVE population AS (SELECT count(DISTINCT patient) AS n FROM patient_diagnoses),
held AS (
    SELECT patient, [code] AS items FROM patient_diagnoses
    UNION ALL
    SELECT held.patient, list_append(items, code)
    FROM held JOIN patient_diagnoses d ON d.patient = held.patient AND code > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, code) >= (SELECT greatest(3, n / 100) FROM population)
)
SELECT array_to_string(items, ',') AS codes, len(items)::INT AS set_size, count(*) AS patients,
    count(*) / (SELECT n FROM population) AS support
FROM held WHERE len(items) > 1 GROUP BY items

WITH RECURSIVE held AS (
    SELECT DISTINCT id, kind, document
    FROM (SELECT id, ssn, drivers, passport FROM raw_patients WHERE id IS NOT NULL)
    UNPIVOT (document FOR kind IN (ssn, drivers, passport))
    WHERE regexp_matches(document, '[1-9]')
), reached AS (
    SELECT id AS patient_id, id AS other FROM raw_patients WHERE id IS NOT NULL
    UNION
    SELECT patient_id, b.id FROM reached JOIN held a ON a.id = other JOIN held b USING (kind, document)
)
SELECT patient_id, min(other) AS person_id, count(*) AS person_size FROM reached GROUP BY 1

WITH counted AS (SELECT *, count(*) OVER (PARTITION BY code) AS patients FROM patient_diagnoses)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS patients_both, a.patients AS patients_a,
    b.patients AS patients_b,
    count(*) * (SELECT count(DISTINCT patient) FROM patient_diagnoses) / (a.patients * b.patients) AS lift
FROM counted a JOIN counted b ON a.patient = b.patient AND a.code < b.code
GROUP BY a.code, b.code, a.patients, b.patients HAVING count(*) >= 2

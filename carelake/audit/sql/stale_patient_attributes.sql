SELECT patient_id, concat_ws(',',
        if(v.birth_date IS DISTINCT FROM l.birth_date, 'birth_date', NULL),
        if(v.county IS DISTINCT FROM l.county, 'county', NULL),
        if(v.death_date IS DISTINCT FROM l.death_date, 'death_date', NULL),
        if(v.ethnicity IS DISTINCT FROM l.ethnicity, 'ethnicity', NULL),
        if(v.gender IS DISTINCT FROM l.gender, 'gender', NULL),
        if(v.healthcare_coverage IS DISTINCT FROM l.healthcare_coverage, 'healthcare_coverage', NULL),
        if(v.healthcare_expenses IS DISTINCT FROM l.healthcare_expenses, 'healthcare_expenses', NULL),
        if(v.income IS DISTINCT FROM l.income, 'income', NULL),
        if(v.marital IS DISTINCT FROM l.marital, 'marital', NULL),
        if(v.name_hash IS DISTINCT FROM l.name_hash, 'name_hash', NULL),
        if(v.race IS DISTINCT FROM l.race, 'race', NULL)) AS stale_columns,
    v.effective_from, (SELECT max(ingest_date) FROM raw_patients WHERE id = v.patient_id) AS latest_load,
    v.death_date IS NULL AND l.death_date IS NOT NULL AS missed_death
FROM silver_patients_history v JOIN silver_patients_first_load l USING (patient_id)
WHERE v.is_current AND stale_columns != ''

SELECT encounter_id, patient_id, provider_id, payer_id, f.organization_id, encounter_class, total_claim_cost,
    length_of_stay_days, readmitted_30d, gender, race, age_group, p.city AS patient_city, p.state AS patient_state,
    provider_name, specialty, d.organization_id AS provider_organization_id, d.city AS provider_city,
    d.state AS provider_state, payer_name, year, quarter, month, weekday
FROM gold_fact_encounters f
LEFT JOIN gold_dim_patient p USING (patient_id)
LEFT JOIN silver_providers d USING (provider_id)
LEFT JOIN silver_payers USING (payer_id)
LEFT JOIN calendar_days ON date_key = start_date_key

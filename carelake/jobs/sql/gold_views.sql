SELECT 'gold.' || table_name AS view_name, column_names, row_count
FROM (
    SELECT table_name, row_count FROM gold_refresh UNION ALL SELECT 'exec_summary', count(*) FROM exec_summary
) JOIN (VALUES
    ('dim_date', 'date,date_key,month,month_name,quarter,weekday,year'),
    ('dim_patient', 'age,age_group,city,ethnicity,gender,income,is_deceased,patient_id,race,state'),
    ('dim_provider', 'city,organization_id,provider_id,provider_name,specialty,state'),
    ('dim_payer', 'payer_id,payer_name'),
    ('fact_encounters', 'base_cost,encounter_class,encounter_id,length_of_stay_days,organization_id,patient_id,'
        || 'patient_out_of_pocket,payer_coverage,payer_id,provider_id,readmitted_30d,reason_desc,'
        || 'start_date_key,start_ts,stop_ts,total_claim_cost'),
    ('agg_readmission_30d', 'discharge_month,inpatient_discharges,provider_id,readmission_rate,readmissions'),
    ('agg_cost_by_condition', 'avg_cost_per_encounter,condition_desc,encounters,patients,total_cost'),
    ('agg_utilization_monthly', 'avg_los_days,encounter_class,encounters,month,patients,total_cost'),
    ('exec_summary', 'generated_at,model,summary')
) AS layouts(table_name, column_names) USING (table_name)

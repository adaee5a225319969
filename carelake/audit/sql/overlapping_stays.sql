WITH stays AS (SELECT * FROM silver_encounters WHERE encounter_class = 'inpatient')
SELECT s.encounter_id, s.patient_id, s.start_ts, e.encounter_id AS earlier_encounter_id,
    (e.stop_ts::DATE - s.start_ts::DATE)::INT AS days_before_earlier_stop, e.stop_ts IS NULL AS earlier_is_open
FROM stays s JOIN stays e ON e.patient_id = s.patient_id AND (e.stop_ts IS NULL OR e.stop_ts > s.start_ts)
    AND (e.start_ts, e.encounter_id) < (s.start_ts, s.encounter_id)
QUALIFY row_number() OVER (PARTITION BY s.encounter_id ORDER BY e.stop_ts DESC NULLS FIRST, e.encounter_id DESC) = 1

WITH routine AS (
    SELECT patient_id, provider_id, count(*) OVER (PARTITION BY patient_id, provider_id) AS seen
    FROM silver_encounters
    WHERE encounter_class IN ('outpatient', 'ambulatory', 'wellness') AND provider_id IS NOT NULL
)
SELECT patient_id, count(*) AS visits, count(DISTINCT provider_id) AS providers,
    first(provider_id ORDER BY seen DESC, provider_id) AS usual_provider_id,
    max(seen) / visits AS usual_provider_share, sum(seen - 1) / (visits * (visits - 1)) AS continuity_index
FROM routine GROUP BY 1 HAVING visits >= 3

SELECT id AS provider_id, organization AS organization_id, provider_name, speciality AS specialty, city, state
FROM raw_providers
QUALIFY row_number() OVER (PARTITION BY id
    ORDER BY ingest_date DESC, organization DESC, provider_name DESC, speciality DESC, city DESC, state DESC) = 1

-- uses: newest_loads
WITH inserted AS (
    FROM newest_loads AS source
    WHERE resource_type = 'Patient' AND (
        SELECT coalesce(bool_or(stored.name_family IS DISTINCT FROM source.name_family
                             OR stored.gender IS DISTINCT FROM source.gender
                             OR stored.birth_date IS DISTINCT FROM source.birth_date
                             OR stored.address_city IS DISTINCT FROM source.address_city
                             OR stored.address_state IS DISTINCT FROM source.address_state), true)
        FROM patient_history AS stored
        WHERE stored.is_current AND stored.id = source.id)
)
SELECT id, name_family, gender, birth_date, address_city, address_state, ingestion_date,
       is_current AND replaced IS NULL AS is_current, valid_from,
       if(is_current AND replaced, DATE '2025-06-15', valid_to) AS valid_to
FROM patient_history LEFT JOIN (SELECT id, true AS replaced FROM inserted) USING (id)
UNION ALL
SELECT id, name_family, gender, birth_date, address_city, address_state, ingestion_date,
       true, DATE '2025-06-15', NULL
FROM inserted

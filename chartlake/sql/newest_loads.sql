-- The merge source: per type and id, the newest loaded row.
-- uses: all_loads
FROM all_loads
WHERE id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY resource_type, id
    ORDER BY ingestion_date DESC, extraction_timestamp DESC, raw_json DESC) = 1

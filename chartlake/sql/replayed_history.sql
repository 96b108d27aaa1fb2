-- The histories that the load days leave when they are merged in order into empty tables.
-- uses: all_loads
SELECT *, (row_number() OVER chain)::INTEGER AS version_number,
       lead(ingestion_date) OVER chain IS NULL AS is_current,
       ingestion_date::DATE AS valid_from,
       (lead(ingestion_date) OVER chain)::DATE AS valid_to
FROM (
    FROM (
        FROM all_loads
        WHERE id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY resource_type, id, ingestion_date
            ORDER BY extraction_timestamp DESC, raw_json DESC) = 1
    )
    QUALIFY record_hash IS DISTINCT FROM lag(record_hash) OVER (
        PARTITION BY resource_type, id ORDER BY ingestion_date)
)
WINDOW chain AS (PARTITION BY resource_type, id ORDER BY ingestion_date)

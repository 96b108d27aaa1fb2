-- uses: resource_types, stored_pages, stored_records
SELECT layer, resource_type AS resource, 'SUCCESS' AS status,
       if(layer = 'silver' AND resource_type IN ('Observation', 'Condition'), 2, 1) AS attempt,
       coalesce(record_count, 0) AS record_count
FROM (
    SELECT resource_type, unnest(['raw', 'bronze', 'silver']) AS layer,
           unnest([fetched, records, ids]) AS record_count
    FROM resource_types
    LEFT JOIN (
        SELECT resource_type, sum(len(entries))::BIGINT AS fetched FROM stored_pages GROUP BY ALL
    ) USING (resource_type)
    LEFT JOIN (
        SELECT resource_type, count(*) AS records, count(DISTINCT id) AS ids
        FROM stored_records
        GROUP BY ALL
    ) USING (resource_type)
)

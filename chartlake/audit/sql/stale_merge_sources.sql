-- uses: stamped_loads
SELECT resource_type, id, ingestion_date, last_updated,
       max(last_updated) OVER (PARTITION BY resource_type, id) AS newest_update
FROM stamped_loads
WHERE id IS NOT NULL
QUALIFY last_updated < newest_update AND row_number() OVER (
    PARTITION BY resource_type, id
    ORDER BY ingestion_date DESC, extraction_timestamp DESC, raw_json DESC) = 1

-- uses: stamped_loads
SELECT resource_type, id, last_updated, ingestion_date, extraction_timestamp
FROM stamped_loads
QUALIFY last_updated >= max(last_updated) OVER (PARTITION BY resource_type) - INTERVAL 72 HOUR

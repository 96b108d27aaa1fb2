-- uses: stamped_records
WITH source AS (
    SELECT *, first_value(last_updated) OVER (
        PARTITION BY resource_type, id
        ORDER BY ingestion_date DESC, extraction_timestamp DESC, raw_json DESC) AS landed_update
    FROM stamped_records
    WHERE valid_from IS NULL AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY resource_type, id
        ORDER BY last_updated DESC NULLS LAST, ingestion_date DESC, extraction_timestamp DESC,
                 raw_json DESC) = 1
), stored AS (
    SELECT resource_type, id, count(*) AS all_rows, count(*) FILTER (is_current) AS open_rows,
           max(last_updated) FILTER (is_current) AS stored_update,
           list(DISTINCT record_hash) FILTER (is_current) AS hashes
    FROM stamped_records
    WHERE valid_from IS NOT NULL
    GROUP BY ALL
)
SELECT resource_type, id, last_updated, ingestion_date, extraction_timestamp,
       CASE WHEN coalesce(open_rows, 0) = 0 THEN 'new'
            WHEN stored_update > last_updated THEN 'stale'
            WHEN hashes = [record_hash] THEN 'unchanged'
            ELSE 'changed' END AS outcome,
       coalesce(landed_update < last_updated, false) AS stale_copy_skipped,
       coalesce(all_rows, 0) + (outcome IN ('new', 'changed'))::INTEGER AS total_rows,
       if(outcome IN ('new', 'changed'), 1, open_rows) AS current_rows
FROM source LEFT JOIN stored USING (resource_type, id)

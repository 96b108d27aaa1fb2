-- uses: resource_types, all_history
SELECT resource_type, count(DISTINCT id) AS unique_ids, count(is_current) AS total_records,
       count(*) FILTER (is_current) AS current_versions,
       count(*) FILTER (NOT is_current) AS historical_versions,
       count(DISTINCT id) FILTER (id_rows > 1) AS multi_version_ids
FROM resource_types
LEFT JOIN (
    SELECT *, count(*) OVER (PARTITION BY resource_type, id) AS id_rows FROM all_history
) USING (resource_type)
GROUP BY ALL

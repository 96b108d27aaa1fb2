-- Per type, what the merge on 2025-06-15 found and the size of the table that it left.
-- uses: resource_types, classified_loads, all_loads, merged_history
SELECT resource_type,
       count(*) FILTER (kind = 'new') AS new_records,
       count(*) FILTER (kind = 'changed') AS changed_records,
       count(*) FILTER (kind = 'unchanged') AS unchanged_records,
       count(*) FILTER (kind = 'rejected') AS rejected_records,
       coalesce(sum(current_rows) FILTER (kind = 'changed'), 0)::BIGINT AS closed_versions,
       count(*) FILTER (kind = 'stored') AS total_records,
       count(*) FILTER (is_current) AS current_versions
FROM (
    FROM resource_types
    UNION ALL BY NAME SELECT resource_type, change_type AS kind, current_rows FROM classified_loads
    UNION ALL BY NAME SELECT resource_type, 'rejected' AS kind FROM all_loads WHERE id IS NULL
    UNION ALL BY NAME SELECT resource_type, 'stored' AS kind, is_current FROM merged_history
)
GROUP BY ALL

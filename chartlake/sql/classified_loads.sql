-- The merge source with what a merge would find for each id.
-- uses: newest_loads, all_history
SELECT source.*, coalesce(len(hashes), 0) AS current_rows,
       CASE WHEN hashes IS NULL THEN 'new'
            WHEN list_distinct(hashes) = [record_hash] THEN 'unchanged'
            ELSE 'changed' END AS change_type
FROM newest_loads AS source
LEFT JOIN (
    SELECT resource_type, id, list(record_hash) AS hashes
    FROM all_history
    WHERE is_current
    GROUP BY ALL
) USING (resource_type, id)

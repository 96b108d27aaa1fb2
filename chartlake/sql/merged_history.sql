-- The histories after the loads were merged on 2025-06-15.
-- uses: classified_loads, all_history
SELECT stored.* REPLACE (
    is_current AND changed.id IS NULL AS is_current,
    if(is_current AND changed.id IS NOT NULL, DATE '2025-06-15', valid_to) AS valid_to)
FROM all_history AS stored
LEFT JOIN (SELECT resource_type, id FROM classified_loads WHERE change_type = 'changed') AS changed
    ON changed.resource_type = stored.resource_type AND changed.id = stored.id
UNION ALL BY NAME
SELECT * EXCLUDE (current_rows, change_type), true AS is_current, DATE '2025-06-15' AS valid_from
FROM classified_loads
WHERE change_type != 'unchanged'

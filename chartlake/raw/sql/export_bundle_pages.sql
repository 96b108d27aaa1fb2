-- uses: current_records
SELECT resource_type, number // 50 + 1 AS page_number, count(*)::INTEGER AS entry_count,
       min(id) AS first_id, max(id) AS last_id
FROM (
    SELECT *, row_number() OVER (PARTITION BY resource_type ORDER BY id) - 1 AS number
    FROM current_records
)
GROUP BY ALL

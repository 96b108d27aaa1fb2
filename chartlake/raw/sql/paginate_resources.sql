-- uses: current_records
SELECT resource_type, id, number // 50 + 1 AS page_number, number // 50 * 50 AS page_offset,
       number % 50 AS entry_index
FROM (
    SELECT *, (row_number() OVER (PARTITION BY resource_type ORDER BY id) - 1)::INTEGER AS number
    FROM current_records
)
WHERE number < 250

-- Per type and id, the newest current row.
-- uses: all_history
FROM all_history
WHERE is_current AND id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY resource_type, id
    ORDER BY valid_from DESC, extraction_timestamp DESC, raw_json DESC) = 1

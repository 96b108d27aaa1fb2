-- One numbered row per stored version of an id, with the number of its copies.
-- uses: all_history
SELECT *, (row_number() OVER (
           PARTITION BY resource_type, id
           ORDER BY valid_from, extraction_timestamp, raw_json))::INTEGER AS version_number
FROM (
    SELECT *, count(*) OVER same AS copies
    FROM all_history
    WHERE id IS NOT NULL
    WINDOW same AS (PARTITION BY resource_type, id, valid_from, extraction_timestamp, raw_json)
    QUALIFY row_number() OVER same = 1
)

WITH loaded AS (
    SELECT 'patient' AS name, column_name, column_type FROM (DESCRIBE patient_loads)
    UNION ALL SELECT 'encounter', column_name, column_type FROM (DESCRIBE encounter_loads)
    UNION ALL SELECT 'observation', column_name, column_type FROM (DESCRIBE observation_loads)
    UNION ALL SELECT 'condition', column_name, column_type FROM (DESCRIBE condition_loads)
), declared AS (
    SELECT unnest(['bronze_', 'silver_']) || name AS table_name, column_name, column_type
    FROM loaded
    UNION ALL
    SELECT 'silver_' || name, unnest(['record_hash', 'is_current', 'valid_from', 'valid_to']),
           unnest(['VARCHAR', 'BOOLEAN', 'DATE', 'DATE'])
    FROM (SELECT DISTINCT name FROM loaded)
    UNION ALL
    SELECT 'run_log', column_name, column_type FROM (DESCRIBE run_log)
)
SELECT table_name, column_name,
       CASE column_type WHEN 'VARCHAR' THEN 'string'
                        WHEN 'VARCHAR[]' THEN 'array<string>'
                        WHEN 'INTEGER' THEN 'int'
                        ELSE lower(split_part(column_type, ' ', 1)) END AS data_type,
       0::BIGINT AS row_count
FROM declared

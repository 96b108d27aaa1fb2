-- An id's first replayed version is inserted unless all its current rows already agree with it.
-- uses: replayed_history, all_history
WITH stored AS (
    FROM all_history WHERE resource_type = 'Observation' AND is_current
), inserted AS (
    SELECT *, if(version_number = 1 AND hashes IS NULL, 'new', 'changed') AS change_type
    FROM replayed_history
    LEFT JOIN (SELECT id, list(DISTINCT record_hash) AS hashes FROM stored GROUP BY id) USING (id)
    WHERE resource_type = 'Observation'
      AND (version_number > 1 OR hashes IS DISTINCT FROM [record_hash])
), feed AS (
    SELECT *, valid_from AS merge_date FROM inserted
    UNION ALL BY NAME
    SELECT * REPLACE ('closed' AS change_type), valid_to AS merge_date
    FROM inserted WHERE NOT is_current
    UNION ALL BY NAME
    SELECT *, 'closed' AS change_type
    FROM stored JOIN (SELECT id, min(valid_from) AS merge_date FROM inserted GROUP BY id) USING (id)
)
SELECT merge_date, change_type, id, status, code_code, code_display, subject_reference,
       effective_datetime, value_quantity, value_unit, extraction_timestamp, record_hash,
       change_type != 'closed' AS is_current, valid_from,
       if(change_type = 'closed', merge_date, NULL) AS valid_to
FROM feed

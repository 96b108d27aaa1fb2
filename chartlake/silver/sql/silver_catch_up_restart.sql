-- An id's first replayed version is inserted unless all its current rows already agree with it.
-- uses: replayed_history, all_history
WITH stored AS (
    FROM all_history WHERE resource_type = 'Condition'
), inserted AS (
    FROM replayed_history AS version
    WHERE resource_type = 'Condition' AND (version_number > 1 OR (
        SELECT coalesce(bool_or(stored.record_hash != version.record_hash), true)
        FROM stored
        WHERE stored.is_current AND stored.id = version.id))
)
SELECT id, clinical_status, code_code, code_display, subject_reference, onset_datetime,
       ingestion_date, is_current AND closed_on IS NULL AS is_current, valid_from,
       if(is_current, closed_on, valid_to) AS valid_to
FROM stored
LEFT JOIN (SELECT id, min(valid_from) AS closed_on FROM inserted GROUP BY id) USING (id)
UNION ALL
SELECT id, clinical_status, code_code, code_display, subject_reference, onset_datetime,
       ingestion_date, is_current, valid_from, valid_to
FROM inserted

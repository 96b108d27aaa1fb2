-- uses: merged_history
SELECT id, status, class_code, class_display, subject_reference, period_start, period_end,
       extraction_timestamp, ingestion_date, record_hash, is_current, valid_from, valid_to
FROM merged_history
WHERE resource_type = 'Encounter'

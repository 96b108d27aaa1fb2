-- uses: merged_history
SELECT id, clinical_status, code_code, code_display, subject_reference, onset_datetime,
       extraction_timestamp, ingestion_date, record_hash, is_current, valid_from, valid_to
FROM merged_history
WHERE resource_type = 'Condition'

-- uses: merged_history
SELECT id, status, code_code, code_display, subject_reference, effective_datetime,
       value_quantity, value_unit, extraction_timestamp, ingestion_date,
       record_hash, is_current, valid_from, valid_to
FROM merged_history
WHERE resource_type = 'Observation'

-- uses: flat_records
SELECT file_path, entry_index, id, resource_type, clinical_status, code_code, code_display,
       subject_reference, onset_datetime, raw_json, extraction_timestamp, api_url, ingestion_date
FROM flat_records
WHERE resource_type = 'Condition'

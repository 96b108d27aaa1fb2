-- uses: flat_records
SELECT file_path, entry_index, id, resource_type, status, class_code, class_display,
       subject_reference, period_start, period_end,
       raw_json, extraction_timestamp, api_url, ingestion_date
FROM flat_records
WHERE resource_type = 'Encounter'

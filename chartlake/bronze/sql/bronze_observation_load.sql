-- uses: flat_records
SELECT file_path, entry_index, id, resource_type, status, code_code, code_display,
       subject_reference, effective_datetime, value_quantity, value_unit,
       CASE WHEN regexp_full_match(value_quantity, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             AND isfinite(try_cast(value_quantity AS DOUBLE))
            THEN try_cast(value_quantity AS DOUBLE) END AS value_number,
       raw_json, extraction_timestamp, api_url, ingestion_date
FROM flat_records
WHERE resource_type = 'Observation'

-- uses: newest_loads
SELECT id, status, code_code, code_display, subject_reference, effective_datetime,
       value_quantity, value_unit, extraction_timestamp, ingestion_date,
       record_hash, true AS is_current, DATE '2025-06-15' AS valid_from, NULL::DATE AS valid_to
FROM newest_loads
WHERE resource_type = 'Observation'

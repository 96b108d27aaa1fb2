SELECT resource_type, id, ingestion_date, extraction_timestamp,
       'name_family,gender,birth_date' AS hashed_columns,
       md5(concat_ws('||', name_family, gender, birth_date)) AS record_hash
FROM patient_loads
UNION ALL
SELECT resource_type, id, ingestion_date, extraction_timestamp,
       'status,subject_reference,period_start',
       md5(concat_ws('||', status, subject_reference, timezone('UTC', period_start)))
FROM encounter_loads
UNION ALL
SELECT resource_type, id, ingestion_date, extraction_timestamp,
       'status,code_code,subject_reference,value_quantity',
       md5(concat_ws('||', status, code_code, subject_reference, value_quantity))
FROM observation_loads
UNION ALL
SELECT resource_type, id, ingestion_date, extraction_timestamp,
       'clinical_status,code_code,subject_reference',
       md5(concat_ws('||', clinical_status, code_code, subject_reference))
FROM condition_loads

-- uses: flat_records
SELECT file_path, entry_index, id, resource_type, name_family, name_given, gender, birth_date,
       address_city, address_state, address_country,
       raw_json, extraction_timestamp, api_url, ingestion_date
FROM flat_records
WHERE resource_type = 'Patient'

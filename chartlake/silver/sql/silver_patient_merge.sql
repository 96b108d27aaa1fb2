-- uses: merged_history
SELECT id, name_family, name_given, gender, birth_date, address_city, address_state,
       address_country, extraction_timestamp, ingestion_date,
       record_hash, is_current, valid_from, valid_to
FROM merged_history
WHERE resource_type = 'Patient'

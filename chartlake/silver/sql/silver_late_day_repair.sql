-- uses: replayed_history
SELECT id, name_family, gender, birth_date, address_city, address_state,
       record_hash, is_current, valid_from, valid_to
FROM replayed_history
WHERE resource_type = 'Patient'

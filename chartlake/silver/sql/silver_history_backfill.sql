-- uses: replayed_history
SELECT resource_type, id, version_number, extraction_timestamp,
       record_hash, is_current, valid_from, valid_to
FROM replayed_history

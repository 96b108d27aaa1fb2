SELECT id,
       (row_number() OVER (
           PARTITION BY id ORDER BY valid_from, valid_to NULLS LAST, extraction_timestamp, raw_json
       ))::INTEGER AS version_number,
       name_family, address_city, gender, is_current, valid_from, valid_to,
       if(is_current, 'CURRENT VERSION', 'HISTORICAL VERSION') AS version_type,
       count(*) OVER (PARTITION BY id) AS version_count
FROM patient_history
WHERE id IS NOT NULL
QUALIFY version_count > 1

SELECT id, name_family, name_given, gender, birth_date, address_city, address_state,
       address_country, valid_from
FROM patient_history
WHERE id IS NOT NULL AND valid_from <= DATE '2024-12-31'
  AND coalesce(valid_to > DATE '2024-12-31', true)
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY valid_from DESC, extraction_timestamp DESC, raw_json DESC) = 1

SELECT id, name_family, gender, address_city, is_current, valid_from, valid_to
FROM patient_history
WHERE id IN (SELECT id FROM patient_loads QUALIFY ingestion_date = max(ingestion_date) OVER ())

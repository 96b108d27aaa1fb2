-- uses: newest_loads, current_records
SELECT resource_type, id, column_name,
       column_name NOT IN ('name_given', 'address_country', 'class_display', 'code_display',
                           'effective_datetime') AS is_hashed
FROM (
    SELECT resource_type, id, to_json(source) AS loaded, to_json(stored) AS held,
           unnest(['name_family', 'name_given', 'gender', 'birth_date', 'address_city',
                   'address_state', 'address_country', 'status', 'class_code', 'class_display',
                   'subject_reference', 'period_start', 'period_end', 'code_code', 'code_display',
                   'effective_datetime', 'value_quantity', 'value_unit', 'clinical_status',
                   'onset_datetime']) AS column_name
    FROM newest_loads AS source
    JOIN current_records AS stored USING (resource_type, id, record_hash)
)
WHERE json_extract(loaded, column_name) IS DISTINCT FROM json_extract(held, column_name)

-- The landed resources of all four types with their flat columns.
-- uses: page_entries, record_times
SELECT file_path, entry_index, id, resource_type, api_url, extraction_timestamp, ingestion_date,
       doc::VARCHAR AS raw_json,
       doc ->> '$.name[0].family' AS name_family,
       doc ->> '$.name[0].given[*]' AS name_given,
       doc ->> '$.gender' AS gender,
       doc ->> '$.birthDate' AS birth_date,
       doc ->> '$.address[0].city' AS address_city,
       doc ->> '$.address[0].state' AS address_state,
       doc ->> '$.address[0].country' AS address_country,
       doc ->> '$.status' AS status,
       doc ->> '$.class.code' AS class_code,
       doc ->> '$.class.display' AS class_display,
       doc ->> '$.subject.reference' AS subject_reference,
       doc ->> '$.code.coding[0].code' AS code_code,
       doc ->> '$.code.coding[0].display' AS code_display,
       doc ->> '$.clinicalStatus.coding[0].code' AS clinical_status,
       doc ->> '$.valueQuantity.unit' AS value_unit,
       doc ->> '$.valueQuantity.value' AS value_text,
       json_type(doc, '$.valueQuantity.value') AS value_type,
       CASE WHEN value_type != 'VARCHAR' THEN try_cast(value_text AS DOUBLE) END AS json_number,
       CASE WHEN json_number = 0 OR value_text = '' THEN NULL
            WHEN value_type = 'DOUBLE' THEN json_number::VARCHAR
            ELSE value_text END AS value_quantity,
       period_start, period_end, effective_datetime, onset_datetime
FROM page_entries
LEFT JOIN (
    SELECT file_path, entry_index,
           max(instant) FILTER (field_name = 'period.start') AS period_start,
           max(instant) FILTER (field_name = 'period.end') AS period_end,
           max(instant) FILTER (field_name = 'effectiveDateTime') AS effective_datetime,
           max(instant) FILTER (field_name = 'onsetDateTime') AS onset_datetime
    FROM record_times
    GROUP BY ALL
) USING (file_path, entry_index)
WHERE is_record

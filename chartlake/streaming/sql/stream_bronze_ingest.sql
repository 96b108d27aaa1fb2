-- uses: page_entries
SELECT file_path, entry_index, resource_type, id,
       CASE WHEN resource_type != 'Patient' THEN doc ->> '$.subject.reference' END
           AS subject_reference,
       ingestion_date, extraction_timestamp
FROM page_entries
WHERE is_record

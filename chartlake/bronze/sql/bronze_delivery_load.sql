-- Later runs of a site come in later deliveries, so the pages that stay are the stored ones.
-- uses: stored_records
SELECT file_path, (entry_number - 1)::INTEGER AS entry_index, records.resource_type, id,
       if(records.resource_type = 'Patient', NULL, doc ->> '$.subject.reference')
           AS subject_reference,
       records.partition_date AS ingestion_date, records.received_at AS extraction_timestamp,
       delivery_number
FROM stored_records AS records
JOIN stored_pages USING (file_path)
JOIN (
    SELECT site_id, run_id,
           (row_number() OVER (PARTITION BY site_id ORDER BY run_id))::INTEGER AS delivery_number
    FROM (SELECT DISTINCT site_id, run_id FROM api_responses)
) USING (site_id, run_id)

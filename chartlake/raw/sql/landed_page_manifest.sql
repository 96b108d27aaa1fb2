-- uses: page_files
SELECT file_path, resource_type, ingestion_date AS partition_date,
       try_cast(regexp_extract(file_path, '/page_(\d{1,9})\.json$', 1) AS INTEGER) AS page_number,
       api_url, extraction_timestamp,
       entries IS NOT NULL AS is_readable, len(entries)::INTEGER AS entry_count
FROM page_files

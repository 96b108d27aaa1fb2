-- uses: page_files, page_entries
SELECT file_path, entry_index, ingestion_date,
       CASE WHEN doc IS NULL THEN 'no_resource'
            WHEN NOT is_record THEN 'wrong_type'
            ELSE 'missing_id' END AS reason
FROM page_entries
WHERE NOT is_record OR id IS NULL
UNION ALL
SELECT file_path, NULL, ingestion_date, 'corrupt_page' FROM page_files WHERE entries IS NULL

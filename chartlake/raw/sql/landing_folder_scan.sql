-- uses: page_files, page_entries
SELECT resource_type, ingestion_date, count(*) AS file_count,
       count(*) FILTER (entries IS NULL) AS unreadable_files,
       coalesce(sum(len(entries)), 0)::BIGINT AS entry_count,
       coalesce(sum(records), 0)::BIGINT AS resource_count
FROM page_files
LEFT JOIN (
    SELECT file_path, count(*) AS records FROM page_entries WHERE is_record GROUP BY ALL
) USING (file_path)
WHERE split_part(file_path, '/', 1) NOT IN ('.', '..')
GROUP BY ALL

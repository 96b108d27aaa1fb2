-- uses: page_entries
SELECT resource_type, ingestion_date, count(*) AS record_count, count(DISTINCT id) AS distinct_ids,
       count(*) FILTER (id IS NULL) AS null_ids, count(DISTINCT file_path) AS source_files
FROM page_entries
WHERE is_record
GROUP BY ALL

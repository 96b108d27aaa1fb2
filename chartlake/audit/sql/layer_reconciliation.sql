-- uses: resource_types, page_files, page_entries
SELECT resource_type,
       (SELECT count(entries) FROM page_files AS page
        WHERE page.resource_type = resource_types.resource_type) AS page_count,
       count(entry_index) AS raw_entries,
       count(*) FILTER (NOT is_record) AS skipped_entries,
       count(*) FILTER (is_record) AS bronze_records,
       count(*) FILTER (is_record AND id IS NULL) AS rejected_records,
       count(id) FILTER (is_record) - count(DISTINCT id) FILTER (is_record) AS duplicate_records,
       count(DISTINCT id) FILTER (is_record) AS source_records
FROM resource_types LEFT JOIN page_entries USING (resource_type)
GROUP BY resource_types.resource_type

-- uses: stored_pages
SELECT file_path, site_id, run_id, resource_type, partition_date, page_number, api_url,
       received_at AS extraction_timestamp, len(entries)::INTEGER AS entry_count
FROM stored_pages

-- The landed files that lie where pages belong; entries is null where a file is unreadable.
SELECT file_path, api_url, extraction_timestamp,
       upper(left(folder, 1)) || substr(folder, 2) AS resource_type,
       split_part(file_path, '/', 4) AS ingestion_date,
       CASE WHEN json_type(page) = 'OBJECT' THEN json_extract(page, '$.entry[*]') END AS entries
FROM (
    SELECT *, split_part(file_path, '/', 3) AS folder, try_cast(content AS JSON) AS page
    FROM landed_pages
    WHERE regexp_full_match(
        file_path,
        '[^/]+/raw/(patient|encounter|observation|condition)/\d{4}-\d\d-\d\d/[^/]+\.json')
)

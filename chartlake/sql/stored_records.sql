-- The resources of their page's type in the stored pages.
-- uses: stored_pages
SELECT *, doc ->> '$.id' AS id
FROM (
    SELECT resource_type, partition_date, received_at, file_path,
           generate_subscripts(entries, 1) AS entry_number,
           json_extract(unnest(entries), '$.resource') AS doc
    FROM stored_pages
)
WHERE (doc ->> '$.resourceType') = resource_type

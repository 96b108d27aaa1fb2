-- One row per entry of a readable page; is_record marks resources of their folder's type.
-- uses: page_files
SELECT * EXCLUDE (entry),
       nullif(entry -> '$.resource', 'null') AS doc,
       entry ->> '$.resource.id' AS id,
       (entry ->> '$.resource.resourceType') IS NOT DISTINCT FROM resource_type AS is_record
FROM (
    SELECT * EXCLUDE (entries), unnest(entries) AS entry,
           (generate_subscripts(entries, 1) - 1)::INTEGER AS entry_index
    FROM page_files
)

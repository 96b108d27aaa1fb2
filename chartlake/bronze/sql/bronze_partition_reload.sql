-- uses: page_entries
SELECT ingestion_date, coalesce(stored.row_count, 0) AS rows_before,
       coalesce(landed.row_count, stored.row_count) AS rows_after,
       coalesce(landed.ids, stored.ids) AS distinct_ids,
       landed.row_count IS NOT NULL AS reloaded
FROM (
    SELECT ingestion_date, count(*) AS row_count, count(DISTINCT id) AS ids
    FROM observation_loads
    GROUP BY ALL
) AS stored
FULL JOIN (
    SELECT ingestion_date, count(*) AS row_count, count(DISTINCT id) AS ids
    FROM page_entries
    WHERE is_record AND resource_type = 'Observation'
    GROUP BY ALL
) AS landed USING (ingestion_date)

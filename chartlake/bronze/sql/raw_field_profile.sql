-- uses: all_loads
SELECT resource_type, ingestion_date, member.key AS field_name, count(*) AS present_count,
       count(*) FILTER (member.type = 'NULL') AS null_count, row_count,
       min(ingestion_date) OVER (PARTITION BY resource_type, member.key) AS first_seen
FROM (
    SELECT *, count(*) OVER (PARTITION BY resource_type, ingestion_date) AS row_count FROM all_loads
), json_each(raw_json) AS member
GROUP BY resource_type, ingestion_date, member.key, row_count

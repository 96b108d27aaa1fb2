-- uses: newest_loads, all_loads
SELECT resource_type, id, ingestion_date, extraction_timestamp, raw_json, copies, distinct_payloads
FROM newest_loads
JOIN (
    SELECT resource_type, id, count(*) AS copies, count(DISTINCT raw_json) AS distinct_payloads
    FROM all_loads
    GROUP BY ALL
) USING (resource_type, id)

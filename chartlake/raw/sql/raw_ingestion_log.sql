-- uses: fetch_pages, resource_types
FROM run_log
UNION ALL
SELECT format('raw_{}_{}', resource_type, strftime(timezone('UTC', runs.ended), '%Y%m%d%H%M%S')),
       'raw_ingestion', resource_type, 'raw', runs.ended, 'SUCCESS', coalesce(fetched, 0)::INTEGER
FROM (SELECT site_id, run_id, max(received_at) AS ended FROM api_responses GROUP BY ALL) AS runs
JOIN resource_types ON true
LEFT JOIN (
    SELECT site_id, run_id, resource_type, sum(len(entries)) AS fetched
    FROM fetch_pages
    WHERE is_accepted
    GROUP BY ALL
) USING (site_id, run_id, resource_type)

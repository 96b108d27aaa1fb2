-- Five rows per fetch: each page's last response, its failure, and whether it is accepted.
-- uses: read_responses
SELECT *, count(failure) OVER (
           PARTITION BY site_id, run_id, resource_type ORDER BY page_number) = 0 AS is_accepted
FROM (
    SELECT slots.*, api_url, received_at, entries,
           (page_offset // 50 + 1)::INTEGER AS page_number,
           CASE WHEN response_id IS NULL THEN 'absent'
                WHEN http_status IS NULL THEN 'timeout'
                WHEN http_status != 200 THEN 'http_error'
                WHEN entries IS NULL THEN 'bad_json'
                WHEN len(entries) = 0 THEN 'no_entries' END AS failure
    FROM (
        SELECT *, unnest([0, 50, 100, 150, 200]) AS page_offset
        FROM (
            SELECT site_id, run_id, resource_type, count(*) AS responses,
                   max(max(received_at)) OVER (PARTITION BY site_id, run_id) AS run_ended_at
            FROM api_responses
            GROUP BY site_id, run_id, resource_type
        )
    ) AS slots
    LEFT JOIN (
        FROM read_responses
        QUALIFY response_id = max(response_id) OVER (
            PARTITION BY site_id, run_id, resource_type, page_offset)
    ) USING (site_id, run_id, resource_type, page_offset)
)

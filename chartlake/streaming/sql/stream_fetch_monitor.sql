-- uses: read_responses
SELECT resource_type,
       timezone('UTC', date_trunc('hour', timezone('UTC', received_at))) AS hour_start,
       count(*) AS responses,
       count(*) FILTER (http_status IS NULL) AS timeouts,
       count(*) FILTER (http_status != 200) AS http_errors,
       count(*) FILTER (http_status = 200 AND answer.entries IS NULL) AS bad_bodies,
       coalesce(sum(len(answer.entries)) FILTER (http_status = 200), 0)::BIGINT AS entries
FROM read_responses AS answer
GROUP BY ALL

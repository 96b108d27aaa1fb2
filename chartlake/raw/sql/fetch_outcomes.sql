-- uses: fetch_pages
SELECT site_id, run_id, resource_type,
       (count(*) FILTER (is_accepted))::INTEGER AS pages_fetched,
       sum(if(is_accepted, len(entries), 0))::BIGINT AS entries_fetched,
       coalesce(arg_min(failure, page_number), 'max_pages') AS stop_reason,
       responses
FROM fetch_pages
GROUP BY ALL

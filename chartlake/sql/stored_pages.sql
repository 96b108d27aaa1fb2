-- The accepted pages at their paths; the latest run wins a path.
-- uses: fetch_pages
FROM (
    SELECT *, strftime(timezone('UTC', run_ended_at), '%Y-%m-%d') AS partition_date,
           format('site_{}/raw/{}/{}/page_{}.json',
                  site_id, lower(resource_type), partition_date, page_number) AS file_path
    FROM fetch_pages
    WHERE is_accepted
)
QUALIFY run_id = max(run_id) OVER (PARTITION BY file_path)

WITH logged AS (
    SELECT DISTINCT *, timezone('UTC', logged_at)::DATE AS log_date FROM run_log
), days AS (
    SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
    FROM logged
), daily AS (
    SELECT resource, log_date, count(log_id) AS runs,
           count(*) FILTER (record_count = 0) AS empty_runs,
           coalesce(sum(record_count), 0)::BIGINT AS records
    FROM (SELECT DISTINCT resource FROM logged)
    JOIN days ON true
    LEFT JOIN logged USING (resource, log_date)
    GROUP BY ALL
)
SELECT *, (log_date - max(log_date) FILTER (records > 0) OVER (
           PARTITION BY resource ORDER BY log_date))::INTEGER AS days_since_data
FROM daily

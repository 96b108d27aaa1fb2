-- uses: current_records
SELECT (grouping(start_month) + grouping(class_code))::INTEGER AS total_level,
       start_month, class_code, count(*) AS encounters,
       count(DISTINCT subject_reference) AS unique_patients,
       avg(timezone('UTC', period_end)::DATE - timezone('UTC', period_start)::DATE)
           FILTER (period_end >= period_start) AS avg_duration_days
FROM (
    SELECT *, date_trunc('month', timezone('UTC', period_start))::DATE AS start_month
    FROM current_records
    WHERE period_start IS NOT NULL
)
GROUP BY ROLLUP (start_month, class_code)

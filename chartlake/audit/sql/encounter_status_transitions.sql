-- uses: distinct_versions
SELECT earlier.status AS from_status, later.status AS to_status, count(*) AS transitions,
       count(DISTINCT id) AS encounters,
       avg(later.valid_from - earlier.valid_from) AS avg_days,
       max(later.valid_from - earlier.valid_from)::INTEGER AS max_days
FROM distinct_versions AS earlier JOIN distinct_versions AS later USING (resource_type, id)
WHERE resource_type = 'Encounter' AND later.version_number = earlier.version_number + 1
GROUP BY ALL

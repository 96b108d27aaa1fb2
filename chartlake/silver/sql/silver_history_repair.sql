-- uses: distinct_versions
SELECT resource_type, id, version_number, extraction_timestamp,
       next_start IS NULL AS is_current, valid_from, next_start AS valid_to,
       copies > 1 OR stored.valid_to IS DISTINCT FROM next_start
                  OR stored.is_current != (next_start IS NULL) AS was_repaired
FROM (
    SELECT *, lead(valid_from) OVER (
               PARTITION BY resource_type, id ORDER BY version_number) AS next_start
    FROM distinct_versions
) AS stored

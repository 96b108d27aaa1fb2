-- uses: all_history
WITH keyed AS (
    FROM all_history WHERE id IS NOT NULL
), intervals AS (
    SELECT *, lead(valid_from) OVER (
               PARTITION BY resource_type, id ORDER BY valid_from, valid_to NULLS LAST) AS following
    FROM (SELECT DISTINCT resource_type, id, valid_from, valid_to FROM keyed)
)
SELECT resource_type, id, 'null_id' AS problem, count(*) AS occurrences
FROM all_history WHERE id IS NULL GROUP BY ALL
UNION ALL
SELECT resource_type, id, 'no_current', 1
FROM keyed GROUP BY resource_type, id HAVING NOT bool_or(is_current)
UNION ALL
SELECT resource_type, id, 'many_current', count(*)
FROM keyed WHERE is_current GROUP BY ALL HAVING count(*) > 1
UNION ALL
SELECT resource_type, id, 'repeated_row', count(*)
FROM (FROM keyed EXCEPT ALL SELECT DISTINCT * FROM keyed) GROUP BY ALL
UNION ALL
SELECT resource_type, id, if(valid_to < following, 'gap', 'overlap'), count(*)
FROM intervals WHERE following IS NOT NULL AND valid_to IS DISTINCT FROM following GROUP BY ALL

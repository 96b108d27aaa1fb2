-- uses: classified_loads, all_history
SELECT resource_type, id, change_type, current_rows FROM classified_loads
UNION ALL
SELECT resource_type, id, 'absent', count(*)
FROM all_history ANTI JOIN classified_loads USING (resource_type, id)
WHERE is_current AND id IS NOT NULL
GROUP BY ALL

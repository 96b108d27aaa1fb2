-- uses: merge_figures
SELECT 1 AS run_number, new_records, changed_records, unchanged_records,
       total_records, current_versions
FROM merge_figures
WHERE resource_type = 'Encounter'
UNION ALL
SELECT 2, 0, 0, new_records + changed_records + unchanged_records, total_records, current_versions
FROM merge_figures
WHERE resource_type = 'Encounter'

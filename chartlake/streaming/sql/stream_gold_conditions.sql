-- uses: newest_loads
SELECT code_code, code_display, clinical_status, count(*) AS condition_count,
       count(DISTINCT subject_reference) AS unique_patients
FROM newest_loads
WHERE resource_type = 'Condition'
GROUP BY ALL

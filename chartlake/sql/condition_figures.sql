SELECT code_code, code_display, clinical_status, count(*) AS condition_count,
       count(DISTINCT subject_reference) AS unique_patients
FROM condition_history
WHERE is_current
GROUP BY ALL

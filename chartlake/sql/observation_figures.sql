-- uses: numbers
SELECT code_code, code_display, value_unit, count(*) AS observation_count,
       count(DISTINCT subject_reference) AS unique_patients,
       avg(number) AS avg_value, min(number) AS min_value, max(number) AS max_value
FROM observation_history LEFT JOIN numbers USING (value_quantity)
WHERE is_current AND value_quantity IS NOT NULL
GROUP BY ALL

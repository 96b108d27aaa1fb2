-- uses: current_records, ages
SELECT code_code, patient.gender, age_decade, count(DISTINCT patient.id) AS patients, population,
       count(DISTINCT patient.id) / population AS prevalence
FROM (
    SELECT *, count(*) OVER (PARTITION BY gender, age_decade) AS population
    FROM (
        SELECT id, gender, CASE WHEN age >= 0 THEN age // 10 * 10 END AS age_decade
        FROM current_records LEFT JOIN ages USING (birth_date)
        WHERE resource_type = 'Patient'
    )
) AS patient
JOIN current_records ON subject_reference = 'Patient/' || patient.id
WHERE clinical_status = 'active' AND code_code IS NOT NULL
GROUP BY code_code, patient.gender, age_decade, population

WITH diagnoses AS (
    SELECT *, count(*) OVER (PARTITION BY code_code) AS patients,
           count(DISTINCT subject_reference) OVER () AS everyone
    FROM (
        SELECT DISTINCT subject_reference, code_code
        FROM condition_history
        WHERE is_current AND subject_reference IS NOT NULL AND code_code IS NOT NULL
    )
)
SELECT a.code_code AS code_a, b.code_code AS code_b, count(*) AS patients_both,
       a.patients AS patients_a, b.patients AS patients_b,
       count(*) * a.everyone / (a.patients * b.patients) AS lift
FROM diagnoses AS a JOIN diagnoses AS b USING (subject_reference)
WHERE a.code_code < b.code_code
GROUP BY code_a, code_b, patients_a, patients_b, a.everyone

-- The age in 2025 for each real birth date.
SELECT DISTINCT birth_date, 2025 - try_cast(left(birth_date, 4) AS INTEGER) AS age
FROM patient_history
WHERE regexp_full_match(birth_date, '\d{4}(-\d\d){0,2}')
  AND try_cast(left(birth_date || '-01-01', 10) AS DATE) >= DATE '0001-01-01'

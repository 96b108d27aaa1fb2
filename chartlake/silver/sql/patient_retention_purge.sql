-- uses: all_records, resource_types
WITH owned AS (
    SELECT resource_type, ingestion_date, valid_from IS NOT NULL AS is_stored,
           string_split(subject_reference, '/') AS pieces,
           if(resource_type = 'Patient', id, pieces[
               least(list_position(pieces, 'Patient'), list_position(pieces, 'patient')) + 1])
               AS patient
    FROM all_records
), expired AS (
    SELECT patient AS erased FROM owned WHERE patient IS NOT NULL GROUP BY patient
    HAVING bool_or(resource_type = 'Patient')
       AND bool_and(is_stored AND ingestion_date < '2025-01-01')
)
SELECT resource_type, count(is_stored) AS rows_before, count(erased) AS rows_deleted,
       count(is_stored) - count(erased) AS rows_after, count(DISTINCT erased) AS patients_affected
FROM resource_types
LEFT JOIN (FROM owned WHERE is_stored) USING (resource_type)
LEFT JOIN expired ON patient = erased
GROUP BY resource_type

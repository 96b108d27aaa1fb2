-- uses: all_history
SELECT resource_type, link_state, count(*) AS row_count,
       count(DISTINCT subject_reference) AS distinct_references
FROM (
    SELECT *, CASE
        WHEN subject_reference IS NULL THEN 'missing'
        WHEN subject_reference IN (SELECT 'Patient/' || id FROM patient_history WHERE is_current)
            THEN 'matched'
        WHEN subject_reference IN (SELECT 'Patient/' || id FROM patient_history) THEN 'closed_only'
        WHEN regexp_full_match(subject_reference, 'Patient/[^/]+') THEN 'orphan'
        ELSE 'other_form' END AS link_state
    FROM all_history
    WHERE is_current AND resource_type != 'Patient'
)
GROUP BY ALL

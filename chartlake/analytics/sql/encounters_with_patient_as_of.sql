-- uses: current_records
SELECT visit.id AS encounter_id, subject_reference, period_start,
       version.valid_from AS patient_valid_from,
       version.gender, version.address_city, version.address_state
FROM (SELECT *, timezone('UTC', period_start)::DATE AS day FROM current_records) AS visit
LEFT JOIN patient_history AS version
    ON subject_reference = 'Patient/' || version.id
   AND version.valid_from <= day AND day < coalesce(version.valid_to, 'infinity')
WHERE visit.resource_type = 'Encounter'
QUALIFY row_number() OVER (
    PARTITION BY visit.id
    ORDER BY version.valid_from DESC, version.extraction_timestamp DESC, version.raw_json DESC) = 1

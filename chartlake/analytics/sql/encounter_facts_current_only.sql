-- uses: current_records
SELECT patient.id AS patient_id, name_family, gender, birth_date, visits.*
FROM current_records AS patient, LATERAL (
    SELECT count(*) AS total_encounters,
           min(period_start) AS first_encounter, max(period_start) AS last_encounter
    FROM current_records
    WHERE resource_type = 'Encounter' AND subject_reference = 'Patient/' || patient.id
) AS visits
WHERE resource_type = 'Patient'

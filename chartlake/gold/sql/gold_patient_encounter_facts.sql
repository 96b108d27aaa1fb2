SELECT patient.id AS patient_id, name_family, gender, birth_date, visits.*
FROM (
    SELECT DISTINCT id, name_family, gender, birth_date FROM patient_history WHERE is_current
) AS patient, LATERAL (
    SELECT count(DISTINCT visit.id) AS total_encounters,
           min(period_start) AS first_encounter, max(period_start) AS last_encounter
    FROM encounter_history AS visit
    WHERE subject_reference = 'Patient/' || patient.id
) AS visits

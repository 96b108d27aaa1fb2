-- uses: current_records, ages
SELECT patient.id AS patient_id, patient.gender, age,
       count(*) FILTER (fact.resource_type = 'Encounter') AS encounter_count,
       count(*) FILTER (fact.resource_type = 'Observation') AS observation_count,
       count(*) FILTER (fact.resource_type = 'Condition') AS condition_count,
       count(*) FILTER (fact.clinical_status = 'active') AS active_conditions,
       max(fact.period_start) AS last_encounter, max(fact.effective_datetime) AS last_observation
FROM current_records AS patient
LEFT JOIN ages USING (birth_date)
LEFT JOIN current_records AS fact ON fact.subject_reference = 'Patient/' || patient.id
WHERE patient.resource_type = 'Patient'
GROUP BY ALL

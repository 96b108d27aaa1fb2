-- All loads and history rows with their record hash. Only history rows have a valid_from.
SELECT *, md5(CASE resource_type
    WHEN 'Patient' THEN concat_ws(
        '||', name_family, gender, birth_date, address_city, address_state)
    WHEN 'Encounter' THEN concat_ws(
        '||', status, class_code, subject_reference,
        timezone('UTC', period_start), timezone('UTC', period_end))
    WHEN 'Observation' THEN concat_ws(
        '||', status, code_code, subject_reference, value_quantity, value_unit)
    WHEN 'Condition' THEN concat_ws(
        '||', clinical_status, code_code, subject_reference, timezone('UTC', onset_datetime))
    END) AS record_hash
FROM (
    FROM patient_loads
    UNION ALL BY NAME FROM encounter_loads
    UNION ALL BY NAME FROM observation_loads
    UNION ALL BY NAME FROM condition_loads
    UNION ALL BY NAME FROM patient_history
    UNION ALL BY NAME FROM encounter_history
    UNION ALL BY NAME FROM observation_history
    UNION ALL BY NAME FROM condition_history
)

SELECT id AS encounter_id, status, class_code, class_display, subject_reference,
       string_split(subject_reference, '/')[2] AS patient_id, period_start, period_end,
       (timezone('UTC', period_end)::DATE - timezone('UTC', period_start)::DATE)::INTEGER
           AS duration_days
FROM encounter_history
WHERE is_current

-- uses: demographics, observation_figures, condition_figures
SELECT 'gold_patient_demographics' AS view_name, count(*) AS row_count FROM demographics
UNION ALL
SELECT 'gold_encounter_summary', count(*) FROM encounter_history WHERE is_current
UNION ALL
SELECT 'gold_patient_encounter_facts', count(*)
FROM (SELECT DISTINCT patient_id, name_family, gender, birth_date FROM demographics)
UNION ALL
SELECT 'gold_observation_summary', count(*) FROM observation_figures
UNION ALL
SELECT 'gold_condition_analysis', count(*) FROM condition_figures

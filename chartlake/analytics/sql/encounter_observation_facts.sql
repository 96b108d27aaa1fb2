-- uses: current_records
SELECT visit.id AS encounter_id, visit.class_code, count(reading.id) AS observation_count,
       count(DISTINCT reading.code_code) AS distinct_codes,
       min(taken) AS first_observation, max(taken) AS last_observation,
       count(*) FILTER (taken < period_start OR taken > period_end) AS outside_period
FROM current_records AS visit
LEFT JOIN (
    SELECT id, code_code, effective_datetime AS taken,
           raw_json ->> '$.encounter.reference' AS pointer
    FROM current_records
    WHERE resource_type = 'Observation'
) AS reading ON pointer = 'Encounter/' || visit.id
WHERE resource_type = 'Encounter'
GROUP BY ALL

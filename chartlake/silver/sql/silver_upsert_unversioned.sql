-- uses: newest_loads, current_records
SELECT id, status, code_code, code_display, subject_reference, effective_datetime,
       value_quantity, value_unit, ingestion_date,
       CASE WHEN count(*) OVER (PARTITION BY id) = 2 THEN 'replaced'
            WHEN is_current THEN 'kept'
            ELSE 'inserted' END AS merge_action
FROM (FROM newest_loads UNION ALL BY NAME FROM current_records)
WHERE resource_type = 'Observation'
QUALIFY row_number() OVER (PARTITION BY id ORDER BY is_current NULLS FIRST) = 1

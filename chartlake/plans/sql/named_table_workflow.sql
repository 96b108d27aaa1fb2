-- uses: all_loads, resource_types
WITH bronze AS (
    SELECT *, unnest(if(is_newest, [2], [1, 2])) AS round_number
    FROM (
        SELECT *,
               ingestion_date = max(ingestion_date) OVER (PARTITION BY resource_type) AS is_newest
        FROM all_loads
    )
), sources AS (
    FROM bronze WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY round_number, resource_type, id
        ORDER BY ingestion_date DESC, extraction_timestamp DESC, raw_json DESC) = 1
), versions AS (
    FROM sources
    QUALIFY record_hash IS DISTINCT FROM lag(record_hash) OVER (
        PARTITION BY resource_type, id ORDER BY round_number)
), silver AS (
    SELECT *, opened = max(opened) OVER (PARTITION BY round_number, resource_type, id) AS is_current
    FROM (
        SELECT * REPLACE (unnest(range(round_number, 3)) AS round_number), round_number AS opened
        FROM versions
    )
), counts AS (
    SELECT round_number, 'bronze_' || lower(resource_type) AS object_name, count(*) AS total,
           NULL::BIGINT AS open_rows
    FROM bronze GROUP BY ALL
    UNION ALL
    SELECT round_number, 'silver_' || lower(resource_type), count(*), count(*) FILTER (is_current)
    FROM silver GROUP BY ALL
    UNION ALL
    SELECT unnest([1, 2]), 'run_log', count(*), NULL FROM run_log
    UNION ALL
    SELECT *, NULL FROM (UNPIVOT (
        SELECT round_number,
               count(*) FILTER (resource_type = 'Patient') AS gold_patient_demographics,
               count(*) FILTER (resource_type = 'Patient') AS gold_patient_encounter_facts,
               count(*) FILTER (resource_type = 'Encounter') AS gold_encounter_summary,
               count(DISTINCT (code_code, code_display, value_unit))
                   FILTER (value_quantity IS NOT NULL) AS gold_observation_summary,
               count(DISTINCT (code_code, code_display, clinical_status))
                   FILTER (resource_type = 'Condition') AS gold_condition_analysis
        FROM silver WHERE is_current GROUP BY ALL
    ) ON COLUMNS('^gold_'))
), objects AS (
    SELECT unnest(['bronze_', 'silver_']) || lower(resource_type) AS object_name FROM resource_types
    UNION ALL
    SELECT unnest(['run_log', 'gold_patient_demographics', 'gold_patient_encounter_facts',
                   'gold_encounter_summary', 'gold_observation_summary', 'gold_condition_analysis'])
)
SELECT round_number::INTEGER AS round_number, object_name,
       if(object_name LIKE 'gold%', 'view', 'table') AS object_type,
       coalesce(total, 0) AS row_count,
       if(object_name LIKE 'silver%', coalesce(open_rows, 0), NULL) AS current_rows
FROM (SELECT *, unnest([1, 2]) AS round_number FROM objects)
LEFT JOIN counts USING (round_number, object_name)

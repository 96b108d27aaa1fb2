-- uses: current_records
WITH RECURSIVE visits AS (
    SELECT id, raw_json ->> '$.partOf.reference' AS pointer
    FROM current_records
    WHERE resource_type = 'Encounter'
), placed(id, root_id, depth) AS (
    SELECT id, id, 0
    FROM visits ANTI JOIN (SELECT 'Encounter/' || id AS pointer FROM visits) USING (pointer)
    UNION ALL
    SELECT visits.id, root_id, depth + 1
    FROM placed JOIN visits ON pointer = 'Encounter/' || placed.id
)
SELECT id AS encounter_id, root_id, depth,
       nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS episode_size,
       root_id IS NULL AS in_loop
FROM visits LEFT JOIN placed USING (id)

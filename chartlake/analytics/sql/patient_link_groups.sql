-- uses: current_records
WITH RECURSIVE patients AS (
    FROM current_records WHERE resource_type = 'Patient'
), stated AS (
    SELECT origin, id AS target
    FROM (SELECT id AS origin, unnest(raw_json ->> '$.link[*].other.reference') AS pointer
          FROM patients)
    JOIN patients ON pointer = 'Patient/' || id
), links AS (
    FROM stated UNION SELECT target, origin FROM stated
), reachable(patient_id, member) AS (
    SELECT id, id FROM patients
    UNION
    SELECT patient_id, target FROM reachable JOIN links ON origin = member
)
SELECT patient_id, min(member) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL

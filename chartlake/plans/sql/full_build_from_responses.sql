-- uses: stored_records
WITH silver AS (
    FROM stored_records
    WHERE id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY resource_type, id
        ORDER BY partition_date DESC, received_at DESC, file_path DESC, entry_number DESC) = 1
), visits AS (
    SELECT doc ->> '$.subject.reference' AS subject,
           CASE WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?')
                THEN timezone('UTC', try_cast(text AS DATE)::TIMESTAMP)
                ELSE try_cast(part.clock || coalesce(nullif(part.seconds, ''), ':00')
                              || coalesce(nullif(part.zone, ''), 'Z') AS TIMESTAMPTZ) END AS began
    FROM (
        SELECT doc, doc ->> '$.period.start' AS text, regexp_extract(
            doc ->> '$.period.start',
            '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d:\d\d)?$',
            ['clock', 'seconds', 'zone']) AS part
        FROM silver
        WHERE resource_type = 'Encounter'
    )
)
SELECT id AS patient_id, doc ->> '$.name[0].family' AS name_family, doc ->> '$.gender' AS gender,
       doc ->> '$.birthDate' AS birth_date, count(subject) AS total_encounters,
       min(began) AS first_encounter, max(began) AS last_encounter
FROM silver LEFT JOIN visits ON subject = 'Patient/' || id
WHERE resource_type = 'Patient'
GROUP BY ALL

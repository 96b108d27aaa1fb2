-- Each time field of each landed resource, as text and as the instant that it names, if any.
-- uses: page_entries
SELECT file_path, entry_index, resource_type, field_name, text,
       CASE WHEN regexp_full_match(text, '\d{4}-\d\d?-\d\d?')
            THEN timezone('UTC', try_cast(text AS DATE)::TIMESTAMP)
            WHEN part.clock != ''
            THEN try_cast(part.clock || coalesce(nullif(part.seconds, ''), ':00')
                          || coalesce(nullif(part.zone, ''), 'Z') AS TIMESTAMPTZ) END AS instant
FROM (
    SELECT *, doc ->> ('$.' || field_name) AS text,
           regexp_extract(
               doc ->> ('$.' || field_name),
               '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d:\d\d)?$',
               ['clock', 'seconds', 'zone']) AS part
    FROM page_entries
    JOIN (VALUES ('Encounter', 'period.start'), ('Encounter', 'period.end'),
                 ('Observation', 'effectiveDateTime'), ('Condition', 'onsetDateTime')
    ) AS fields(resource_type, field_name) USING (resource_type)
    WHERE is_record
)

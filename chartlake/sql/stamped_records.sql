-- All loaded and stored rows with the instant at which their server last updated them.
-- uses: all_records
SELECT *, try_cast(part.clock || coalesce(nullif(part.seconds, ''), ':00')
                   || coalesce(nullif(part.zone, ''), 'Z') AS TIMESTAMPTZ) AS last_updated
FROM (
    SELECT *, regexp_extract(
        raw_json ->> '$.meta.lastUpdated',
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d)(:\d\d(?:\.\d+)?)?(Z|[+-]\d\d:\d\d)?$',
        ['clock', 'seconds', 'zone']) AS part
    FROM all_records
)

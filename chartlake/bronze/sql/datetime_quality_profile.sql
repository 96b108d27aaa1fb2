-- uses: record_times
SELECT resource_type, field_name,
       CASE WHEN coalesce(text, '') = '' THEN 'missing'
            WHEN instant IS NOT NULL THEN if(contains(text, 'T'), 'date_time', 'date')
            WHEN regexp_full_match(text, '\d{4}(-\d\d)?') THEN 'partial'
            ELSE 'invalid' END AS form,
       count(*) AS value_count, min(instant) AS earliest, max(instant) AS latest
FROM record_times
GROUP BY ALL

-- The API responses; entries is null where a body is no JSON object.
SELECT * EXCLUDE (page),
       CASE WHEN json_type(page) = 'OBJECT' THEN json_extract(page, '$.entry[*]') END AS entries
FROM (SELECT *, try_cast(body AS JSON) AS page FROM api_responses)

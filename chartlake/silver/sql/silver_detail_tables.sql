-- uses: current_records
WITH elements AS (
    SELECT resource_type, id, list_name, field_name, unnest(list) AS element,
           (generate_subscripts(list, 1) - 1)::INTEGER AS element_index
    FROM (
        SELECT *, unnest(fields) AS field_name, (raw_json -> ('$.' || list_name))::JSON[] AS list
        FROM current_records
        JOIN (VALUES ('Patient', 'name', ['family', 'given']),
                     ('Patient', 'address', ['city', 'state', 'country']),
                     ('Patient', 'identifier', ['value']),
                     ('Observation', 'code.coding', ['code', 'display']),
                     ('Condition', 'code.coding', ['code', 'display']),
                     ('Condition', 'clinicalStatus.coding', ['code'])
        ) AS lists(resource_type, list_name, fields) USING (resource_type)
    )
)
FROM (
    SELECT resource_type, id, list_name, element_index, field_name,
           (generate_subscripts(texts, 1) - 1)::INTEGER AS value_index, unnest(texts) AS field_value
    FROM (
        SELECT *, if(field_name = 'given', element ->> '$.given[*]', [element ->> field_name])
                      AS texts
        FROM elements
    )
)
WHERE field_value IS NOT NULL

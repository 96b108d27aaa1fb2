-- uses: all_history
SELECT resource_type, as_of_date,
       count(*) FILTER (valid_from = as_of_date) AS opened,
       count(*) FILTER (valid_to = as_of_date) AS closed,
       count(*) FILTER (valid_from <= as_of_date AND coalesce(valid_to > as_of_date, true))
           AS valid_rows
FROM (
    SELECT resource_type,
           unnest(generate_series(min(valid_from), max(coalesce(valid_to, valid_from)),
                                  INTERVAL 1 DAY))::DATE AS as_of_date
    FROM all_history
    GROUP BY resource_type
)
JOIN all_history USING (resource_type)
GROUP BY ALL

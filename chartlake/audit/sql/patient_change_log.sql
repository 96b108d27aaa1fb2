-- uses: distinct_versions
SELECT id, version_number, column_name,
       lag(value) OVER (PARTITION BY id, column_name ORDER BY version_number) AS old_value,
       value AS new_value, valid_from AS changed_on,
       version_number > min(version_number) OVER (PARTITION BY id, column_name, value)
           AS is_reversal
FROM (
    SELECT id, version_number, valid_from,
           unnest(['name_family', 'gender', 'birth_date', 'address_city', 'address_state'])
               AS column_name,
           unnest([name_family, gender, birth_date, address_city, address_state]) AS value
    FROM distinct_versions
    WHERE resource_type = 'Patient'
)
QUALIFY version_number > 1 AND old_value IS DISTINCT FROM new_value

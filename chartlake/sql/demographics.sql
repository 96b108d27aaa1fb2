-- uses: ages
SELECT id AS patient_id, name_family, name_given[1] AS first_name, gender, birth_date, age,
       address_city, address_state, address_country
FROM patient_history LEFT JOIN ages USING (birth_date)
WHERE is_current

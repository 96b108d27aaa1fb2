-- uses: current_records, numbers
SELECT subject_reference, code_code, value_unit, id AS observation_id,
       effective_datetime AS latest_time, number AS latest_value,
       lag(effective_datetime) OVER series AS previous_time,
       lag(number) OVER series AS previous_value,
       row_number() OVER series AS reading_count
FROM current_records JOIN numbers USING (value_quantity)
WHERE subject_reference IS NOT NULL AND code_code IS NOT NULL AND effective_datetime IS NOT NULL
WINDOW series AS (
    PARTITION BY subject_reference, code_code, value_unit ORDER BY effective_datetime, id)
QUALIFY lead(id) OVER series IS NULL

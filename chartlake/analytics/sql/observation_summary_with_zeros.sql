-- uses: flat_records
SELECT code_code, code_display, value_unit, count(*) AS observation_count,
       count(*) FILTER (json_number = 0) AS zero_count,
       count(DISTINCT subject_reference) AS unique_patients,
       avg(json_number) AS avg_value, min(json_number) AS min_value, max(json_number) AS max_value
FROM (
    FROM flat_records
    WHERE resource_type = 'Observation' AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY ingestion_date DESC, extraction_timestamp DESC NULLS LAST,
                 file_path DESC, entry_index DESC) = 1
)
WHERE json_number IS NOT NULL
GROUP BY ALL

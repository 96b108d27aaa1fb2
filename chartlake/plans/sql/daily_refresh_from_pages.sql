-- uses: flat_records, all_history
WITH stored AS (
    FROM all_history WHERE resource_type = 'Condition' AND is_current
), source AS (
    SELECT *, md5(concat_ws('||', clinical_status, code_code, subject_reference,
                            timezone('UTC', onset_datetime))) AS record_hash
    FROM flat_records
    WHERE resource_type = 'Condition' AND id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY ingestion_date DESC, extraction_timestamp DESC NULLS LAST,
                 file_path DESC, entry_index DESC) = 1
), inserted AS (
    FROM source
    WHERE (SELECT coalesce(bool_or(stored.record_hash != source.record_hash), true)
           FROM stored WHERE stored.id = source.id)
)
SELECT code_code, code_display, clinical_status, count(*) AS condition_count,
       count(DISTINCT subject_reference) AS unique_patients
FROM (FROM stored ANTI JOIN inserted USING (id) UNION ALL BY NAME FROM inserted)
GROUP BY ALL

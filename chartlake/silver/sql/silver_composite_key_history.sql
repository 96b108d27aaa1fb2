SELECT subject_reference, code_code, clinical_status, row_hash,
       lead(day) OVER chain IS NULL AS is_active, day AS start_date,
       lead(day) OVER chain AS end_date
FROM (
    FROM (
        SELECT *, ingestion_date::DATE AS day, md5(coalesce(clinical_status, '')) AS row_hash
        FROM condition_loads
        WHERE subject_reference IS NOT NULL AND code_code IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY subject_reference, code_code, ingestion_date
            ORDER BY extraction_timestamp DESC, raw_json DESC) = 1
    )
    QUALIFY row_hash IS DISTINCT FROM lag(row_hash) OVER (
        PARTITION BY subject_reference, code_code ORDER BY day)
)
WINDOW chain AS (PARTITION BY subject_reference, code_code ORDER BY day)

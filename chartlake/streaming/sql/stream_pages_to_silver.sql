-- uses: flat_records
SELECT id, name_family, gender, birth_date, address_city, address_state, record_hash,
       lead(day) OVER chain IS NULL AS is_current, day AS valid_from,
       lead(day) OVER chain AS valid_to
FROM (
    FROM (
        SELECT *, ingestion_date::DATE AS day, md5(concat_ws(
            '||', name_family, gender, birth_date, address_city, address_state)) AS record_hash
        FROM flat_records
        WHERE resource_type = 'Patient' AND id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id, ingestion_date
            ORDER BY extraction_timestamp DESC NULLS LAST, file_path DESC, entry_index DESC) = 1
    )
    QUALIFY record_hash IS DISTINCT FROM lag(record_hash) OVER (PARTITION BY id ORDER BY day)
)
WINDOW chain AS (PARTITION BY id ORDER BY day)

-- uses: all_records
SELECT * EXCLUDE (is_current, valid_from, valid_to) FROM all_records WHERE valid_from IS NULL

-- uses: stamped_records
SELECT * EXCLUDE (is_current, valid_from, valid_to) FROM stamped_records WHERE valid_from IS NULL

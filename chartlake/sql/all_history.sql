-- uses: all_records
SELECT * FROM all_records WHERE valid_from IS NOT NULL

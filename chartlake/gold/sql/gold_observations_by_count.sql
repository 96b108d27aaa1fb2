-- uses: observation_figures
SELECT row_number() OVER (
           ORDER BY observation_count DESC, code_code NULLS LAST, code_display NULLS LAST,
                    value_unit NULLS LAST) AS place, *
FROM observation_figures

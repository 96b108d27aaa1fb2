-- uses: condition_figures
SELECT (row_number() OVER (
           ORDER BY condition_count DESC, code_code NULLS LAST, code_display NULLS LAST,
                    clinical_status NULLS LAST))::INTEGER AS place, *
FROM condition_figures
QUALIFY place <= 10

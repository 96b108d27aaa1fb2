-- uses: current_records
WITH admissions AS (
    FROM current_records
    WHERE class_code = 'IMP' AND status IN ('finished', 'in-progress')
      AND subject_reference IS NOT NULL AND period_start IS NOT NULL
)
SELECT stay.id AS encounter_id, stay.subject_reference, stay.period_end,
       later.id AS next_encounter_id, later.period_start AS next_start,
       coalesce(later.period_start <= stay.period_end + INTERVAL 720 HOUR, false) AS readmitted
FROM admissions AS stay
LEFT JOIN admissions AS later
    ON later.subject_reference = stay.subject_reference AND later.period_start > stay.period_end
WHERE stay.status = 'finished' AND stay.period_end >= stay.period_start
QUALIFY row_number() OVER (PARTITION BY stay.id ORDER BY later.period_start, later.id) = 1

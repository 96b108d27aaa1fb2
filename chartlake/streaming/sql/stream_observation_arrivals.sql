SELECT ingestion_date, patient_known, count(*) AS observations,
       count(*) FILTER (effective_datetime IS NULL) AS undated,
       count(*) FILTER (lag_days > 30) AS late, max(lag_days)::INTEGER AS max_lag_days
FROM (
    SELECT *, ingestion_date::DATE - timezone('UTC', effective_datetime)::DATE AS lag_days,
           EXISTS (FROM patient_history AS patient
                   WHERE is_current AND subject_reference = 'Patient/' || patient.id)
               AS patient_known
    FROM observation_loads
)
GROUP BY ALL

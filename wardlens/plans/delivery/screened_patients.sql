-- Typed patient rows with the reason to refuse them, if any.
-- uses: patient_rows_typed
SELECT *,
    CASE
        WHEN failed_fields <> '' THEN 'invalid'
        WHEN row_number() OVER (PARTITION BY r) > 1 THEN 'repeated'
        WHEN count(DISTINCT r) OVER (PARTITION BY patient_id, failed_fields) > 1 THEN 'conflicting'
    END AS reason
FROM patient_rows_typed r

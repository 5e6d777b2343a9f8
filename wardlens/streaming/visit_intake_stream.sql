-- uses: visit_rows_typed
SELECT DISTINCT visit_rows_typed.* EXCLUDE (failed_fields),
    patients.patient_id NOTNULL AS patient_known, city, insurance_provider
FROM visit_rows_typed LEFT JOIN patients USING (patient_id)
WHERE failed_fields = ''

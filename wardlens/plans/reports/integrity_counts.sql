SELECT 'patients' AS check_name, count(*) AS row_count FROM patients
UNION ALL SELECT 'visits', count(*) FROM visits
UNION ALL SELECT 'billing', count(*) FROM billing
UNION ALL
SELECT 'visits_without_patient', count(*) FROM visits ANTI JOIN patients USING (patient_id)
UNION ALL SELECT 'billing_without_visit', count(*) FROM billing ANTI JOIN visits USING (visit_id)
UNION ALL SELECT 'visits_without_billing', count(*) FROM visits ANTI JOIN billing USING (visit_id)

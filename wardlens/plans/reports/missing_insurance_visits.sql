SELECT visit_id, patient_id, city, insurance_provider, department, visit_date
FROM visits JOIN patients USING (patient_id)
WHERE coalesce(trim(insurance_provider, ' '), '') = ''

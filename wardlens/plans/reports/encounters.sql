SELECT visit_id, patients.*, visits.* EXCLUDE (visit_id, patient_id), billing.* EXCLUDE (visit_id),
    approved_amount::DOUBLE / nullif(billed_amount, 0) AS visit_realization_ratio
FROM visits JOIN patients USING (patient_id) LEFT JOIN billing USING (visit_id)

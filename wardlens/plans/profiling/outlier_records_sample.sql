-- uses: encounters, outlier_categories
SELECT visit_id, patient_id, department, insurance_provider, billed_amount, payment_days,
    length_of_stay_hours, COLUMNS('_outlier_category$')
FROM encounters JOIN outlier_categories USING (visit_id)
WHERE billed_amount_outlier_flag + payment_days_outlier_flag + length_of_stay_hours_outlier_flag > 0
ORDER BY visit_id
LIMIT 500

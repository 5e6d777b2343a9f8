-- uses: encounters, patient_history_features, insurer_history_features, department_features
-- uses: calendar_features, financial_features, outlier_categories
SELECT visit_id, e.patient_id, bill_id, doctor_id, age, age_band, gender, city,
    e.insurance_provider, chronic_flag, registration_date, visit_date, billing_date, e.department,
    visit_type, length_of_stay_hours, billed_amount, approved_amount, payment_days, risk_score,
    claim_status,
    patient_history_features.* EXCLUDE (visit_id, patient_id),
    insurer_history_features.* EXCLUDE (visit_id, insurance_provider),
    department_features.* EXCLUDE (visit_id, department),
    calendar_features.* EXCLUDE (visit_id, age_band),
    financial_features.* EXCLUDE (visit_id),
    outlier_categories.* EXCLUDE (visit_id),
    visit_realization_ratio
FROM encounters e
JOIN patient_history_features USING (visit_id)
JOIN insurer_history_features USING (visit_id)
JOIN department_features USING (visit_id)
JOIN calendar_features USING (visit_id)
JOIN financial_features USING (visit_id)
JOIN outlier_categories USING (visit_id)

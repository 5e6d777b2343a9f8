-- The model table's ids, order columns, critical fields and claim inputs, nulls kept.
-- uses: feature_table_build
SELECT bill_id, visit_id, visit_date, billing_date, claim_status, approved_amount, payment_days,
    gender, city, insurance_provider, department, visit_type, doctor_id::VARCHAR AS doctor_id,
    age_band,
    COLUMNS([
        'age', 'chronic_flag', 'length_of_stay_hours', 'billed_amount', 'patient_prior_visit_count',
        'patient_prior_avg_los_hours', 'patient_prior_avg_los_missing_flag',
        'provider_prior_claim_count', 'provider_prior_rejection_rate',
        'provider_prior_rejection_missing_flag', 'days_since_registration', 'billing_lag_days',
        'visit_before_registration_flag', 'billing_before_visit_flag', 'same_day_billing_flag',
        'visit_month', 'visit_quarter', 'visit_day_of_week', 'visit_week_of_year',
        'visit_is_weekend', 'billing_month', 'billing_day_of_week', 'high_billed_amount_flag',
        'billed_amount_outlier_flag', 'length_of_stay_hours_outlier_flag'
    ])::DOUBLE
FROM feature_table_build

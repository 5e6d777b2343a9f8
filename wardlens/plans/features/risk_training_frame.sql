-- uses: feature_table_build
SELECT visit_id,
    if(row_number() OVER (ORDER BY visit_date, visit_id) * 5 <= count(*) OVER () * 4,
        'train', 'test') AS split,
    risk_score AS label, gender, city,
    coalesce(insurance_provider, 'Unknown') AS insurance_provider,
    department, visit_type, doctor_id::VARCHAR AS doctor_id, age_band,
    COLUMNS([
        'age', 'chronic_flag', 'length_of_stay_hours', 'patient_prior_visit_count',
        'patient_prior_avg_los_hours', 'patient_prior_avg_los_missing_flag',
        'days_since_registration', 'visit_before_registration_flag', 'visit_month',
        'visit_quarter', 'visit_day_of_week', 'visit_week_of_year', 'visit_is_weekend'
    ])::DOUBLE
FROM feature_table_build

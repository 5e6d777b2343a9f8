-- Which valid calls have equal model inputs, found without hashing.
-- uses: valid_requests, request_features
SELECT call_id, model_name, count(*) OVER twins AS same_input_calls,
    min(call_id) OVER twins AS first_call_id
FROM valid_requests JOIN request_features USING (call_id, model_name)
WINDOW twins AS (
    PARTITION BY model_name, numbers, texts['gender'], texts['city'], texts['insurance_provider'],
        texts['department'], texts['visit_type'], days_since_registration, visit_month,
        visit_day_of_week, visit_week_of_year, billing_lag_days, billing_month, billing_day_of_week
)

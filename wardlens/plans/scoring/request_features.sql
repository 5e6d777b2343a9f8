-- uses: valid_requests
SELECT call_id, model_name,
    CASE WHEN age > 65 THEN '66+' WHEN age > 50 THEN '51-65' WHEN age > 35 THEN '36-50'
        WHEN age > 17 THEN '18-35' ELSE '0-17' END AS age_band,
    (visited - registered)::INTEGER AS days_since_registration,
    (visited < registered)::INTEGER AS visit_before_registration_flag,
    month(visited)::INTEGER AS visit_month,
    quarter(visited)::INTEGER AS visit_quarter,
    (isodow(visited) - 1)::INTEGER AS visit_day_of_week,
    week(visited)::INTEGER AS visit_week_of_year,
    (isodow(visited) > 5)::INTEGER AS visit_is_weekend,
    (billed - visited)::INTEGER AS billing_lag_days,
    (billed < visited)::INTEGER AS billing_before_visit_flag,
    (billed = visited)::INTEGER AS same_day_billing_flag,
    month(billed)::INTEGER AS billing_month,
    (isodow(billed) - 1)::INTEGER AS billing_day_of_week
FROM (
    SELECT call_id, model_name, numbers['age'] AS age,
        texts['registration_date'][:10]::DATE AS registered,
        texts['visit_date'][:10]::DATE AS visited,
        texts['billing_date'][:10]::DATE AS billed
    FROM valid_requests
)

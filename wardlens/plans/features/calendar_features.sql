-- uses: encounters
SELECT visit_id,
    CASE WHEN age > 65 THEN '66+' WHEN age > 50 THEN '51-65' WHEN age > 35 THEN '36-50'
        WHEN age > 17 THEN '18-35' ELSE '0-17' END AS age_band,
    (visit_date - registration_date)::INTEGER AS days_since_registration,
    (billing_date - visit_date)::INTEGER AS billing_lag_days,
    if(visit_date < registration_date, 1, 0) AS visit_before_registration_flag,
    if(billing_date < visit_date, 1, 0) AS billing_before_visit_flag,
    if(billing_date = visit_date, 1, 0) AS same_day_billing_flag,
    year(visit_date)::INTEGER AS visit_year,
    month(visit_date)::INTEGER AS visit_month,
    quarter(visit_date)::INTEGER AS visit_quarter,
    (isodow(visit_date) - 1)::INTEGER AS visit_day_of_week,
    week(visit_date)::INTEGER AS visit_week_of_year,
    if(isodow(visit_date) > 5, 1, 0) AS visit_is_weekend,
    year(billing_date)::INTEGER AS billing_year,
    month(billing_date)::INTEGER AS billing_month,
    (isodow(billing_date) - 1)::INTEGER AS billing_day_of_week
FROM encounters

-- uses: fenced_values
SELECT visit_id,
    max(category) FILTER (field_name = 'billed_amount') AS billed_amount_outlier_category,
    contains(billed_amount_outlier_category, '_')::INTEGER AS billed_amount_outlier_flag,
    max(category) FILTER (field_name = 'payment_days') AS payment_days_outlier_category,
    contains(payment_days_outlier_category, '_')::INTEGER AS payment_days_outlier_flag,
    max(category) FILTER (field_name = 'length_of_stay_hours')
        AS length_of_stay_hours_outlier_category,
    contains(length_of_stay_hours_outlier_category, '_')::INTEGER
        AS length_of_stay_hours_outlier_flag
FROM fenced_values
GROUP BY visit_id

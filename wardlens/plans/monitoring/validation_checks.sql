-- The validation report without its free text.
-- uses: monitored_values
WITH current_values AS (
    SELECT *,
        round(min(value) FILTER (is_reference) OVER (PARTITION BY field), 6) AS lowest,
        round(max(value) FILTER (is_reference) OVER (PARTITION BY field), 6) AS highest,
        bool_or(is_reference) OVER (PARTITION BY field, content) AS is_known
    FROM monitored_values
    WHERE model_name = 'claim'
    QUALIFY NOT is_reference
), verdicts AS (
    SELECT 'missing_value' AS check_type, field, content ISNULL AS violates
    FROM current_values WHERE field NOT IN ('approved_amount', 'payment_days')
    UNION ALL
    SELECT 'unseen_category', field, content NOTNULL AND NOT is_known
    FROM current_values WHERE is_category
    UNION ALL
    SELECT 'reference_range', field,
        if(value NOTNULL, coalesce(value NOT BETWEEN lowest AND highest, false), NULL)
    FROM current_values WHERE NOT is_category
    UNION ALL
    SELECT 'business_range', field,
        NOT CASE
            WHEN field = 'age' THEN value BETWEEN 0 AND 120
            WHEN field LIKE '%flag' OR field LIKE '%rate' THEN value BETWEEN 0 AND 1
            WHEN field LIKE '%month' THEN value BETWEEN 1 AND 12
            WHEN field LIKE '%quarter' THEN value BETWEEN 1 AND 4
            WHEN field LIKE '%day_of_week' THEN value BETWEEN 0 AND 6
            WHEN field LIKE '%week_of_year' THEN value BETWEEN 1 AND 53
            ELSE value >= 0
        END
    FROM current_values
    WHERE NOT is_category
        AND field NOT IN ('days_since_registration', 'billing_lag_days', 'visit_is_weekend')
    UNION ALL
    SELECT 'critical_field_quality', field, coalesce(value < 0, true)
    FROM current_values WHERE field IN ('approved_amount', 'payment_days', 'length_of_stay_hours')
)
SELECT check_type, field, count(*) FILTER (violates) AS violation_count,
    count(violates) AS denominator,
    round((violation_count / greatest(denominator, 1))::DECIMAL(38, 12), 6)::DOUBLE
        AS violation_rate,
    if(violation_count = 0, 'pass', if(check_type = 'reference_range', 'warn', 'fail')) AS severity
FROM verdicts
GROUP BY check_type, field

-- uses: feature_table_build
WITH described AS (
    SELECT field_name, count(value) AS value_count, count(*) - count(value) AS missing_count,
        avg(value) AS mean, stddev_samp(value) AS std, min(value) AS min,
        quantile_cont(value, 0.25) AS p25, median(value) AS median,
        quantile_cont(value, 0.75) AS p75, quantile_cont(value, 0.95) AS p95,
        quantile_cont(value, 0.99) AS p99, max(value) AS max
    FROM (
        SELECT COLUMNS([
            'age', 'length_of_stay_hours', 'billed_amount', 'approved_amount', 'payment_days',
            'days_since_registration', 'billing_lag_days', 'patient_total_visits',
            'patient_prior_visit_count', 'provider_rejection_rate', 'provider_prior_rejection_rate'
        ])::DOUBLE
        FROM feature_table_build
    ) UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
    GROUP BY field_name
)
SELECT field_name, value_count, missing_count,
    round(COLUMNS(* EXCLUDE (field_name, value_count, missing_count))::DECIMAL(38, 9), 4)::DOUBLE
FROM described

-- uses: calendar_features, financial_features
SELECT replace(flag, '_flag', '') AS quality_check, sum(value)::BIGINT AS issue_count,
    round((100 * avg(value))::DECIMAL(38, 12), 2)::DOUBLE AS issue_pct
FROM (SELECT * FROM calendar_features JOIN financial_features USING (visit_id)) UNPIVOT (
    value FOR flag IN (
        visit_before_registration_flag, billing_before_visit_flag, same_day_billing_flag,
        high_billed_zero_or_missing_approved_flag
    )
)
GROUP BY flag

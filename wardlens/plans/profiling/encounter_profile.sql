-- uses: encounters, financial_features
SELECT count(*) AS encounter_rows,
    count(*) FILTER (risk_score = 'Low') AS risk_low,
    count(*) FILTER (risk_score = 'Medium') AS risk_medium,
    count(*) FILTER (risk_score = 'High') AS risk_high,
    count(*) FILTER (claim_status = 'Paid') AS claim_paid,
    count(*) FILTER (claim_status = 'Pending') AS claim_pending,
    count(*) FILTER (claim_status = 'Rejected') AS claim_rejected,
    count(*) - count(approved_amount) AS missing_approved_amount_count,
    count(*) - count(payment_days) AS missing_payment_days_count,
    count(*) - count(length_of_stay_hours) AS missing_length_of_stay_count,
    count(*) FILTER (visit_date < registration_date) AS visit_before_registration_count,
    count(*) FILTER (billing_date < visit_date) AS billing_before_visit_count,
    count(*) FILTER (high_billed_zero_or_missing_approved_flag = 1)
        AS high_billed_zero_or_missing_approved_count,
    coalesce(sum(billed_amount), 0)::DECIMAL(28, 2) AS total_billed_amount,
    coalesce(sum(approved_amount), 0)::DECIMAL(28, 2) AS total_approved_amount,
    round(total_approved_amount::DOUBLE / nullif(total_billed_amount, 0), 6)
        AS overall_revenue_realization_ratio
FROM encounters JOIN financial_features USING (visit_id)

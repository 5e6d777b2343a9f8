-- uses: encounters
SELECT visit_id,
    if(approved_amount ISNULL, 1, 0) AS approved_amount_missing_flag,
    if(payment_days ISNULL, 1, 0) AS payment_days_missing_flag,
    if(length_of_stay_hours ISNULL, 1, 0) AS length_of_stay_missing_flag,
    if(approved_amount > 0, 0, 1) AS approved_amount_zero_flag,
    approved_amount_zero_flag AS approved_amount_zero_or_missing_flag,
    coalesce(approved_amount, 0)::DOUBLE / nullif(billed_amount, 0) AS approved_to_billed_ratio,
    (billed_amount - coalesce(approved_amount, 0))::DECIMAL(18, 2) AS revenue_gap_amount,
    if(claim_status = 'Rejected', 1, 0) AS claim_rejected_flag,
    if(claim_status = 'Pending', 1, 0) AS claim_pending_flag,
    if(risk_score = 'High', 1, 0) AS high_risk_flag,
    if(billed_amount >= round(quantile_cont(billed_amount::DOUBLE, 0.95) OVER (), 6), 1, 0)
        AS high_billed_amount_flag,
    high_billed_amount_flag * approved_amount_zero_flag AS high_billed_zero_or_missing_approved_flag
FROM encounters

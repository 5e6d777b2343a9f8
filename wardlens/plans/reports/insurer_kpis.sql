-- uses: encounters
SELECT insurance_provider, count(DISTINCT patient_id) AS covered_patients, count(*) AS total_visits,
    sum(billed_amount)::DECIMAL(28, 2) AS total_billed_amount,
    coalesce(sum(approved_amount), 0)::DECIMAL(28, 2) AS total_approved_amount,
    count(*) FILTER (claim_status = 'Rejected') AS rejected_claims,
    round((100 * rejected_claims / total_visits)::DECIMAL(38, 12), 2)::DOUBLE
        AS claim_rejection_rate_pct,
    round(avg(payment_days)::DECIMAL(38, 12), 2)::DOUBLE AS avg_payment_days,
    round(total_approved_amount::DOUBLE / nullif(total_billed_amount, 0), 4)
        AS revenue_realization_ratio
FROM encounters
GROUP BY insurance_provider

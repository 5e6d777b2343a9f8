-- uses: claims
SELECT bill_id, visit_id, patient_id, department, insurance_provider, billed_amount,
    approved_amount, claim_status, payment_days, billing_date
FROM claims
QUALIFY row_number() OVER (ORDER BY billed_amount DESC, bill_id DESC) <= count(*) OVER () // 20
    AND coalesce(approved_amount, 0) = 0

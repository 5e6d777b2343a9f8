-- uses: claim_inputs
SELECT bill_id, visit_id,
    if(row_number() OVER (ORDER BY billing_date, bill_id) * 5 <= count(*) OVER () * 4,
        'train', 'test') AS split,
    claim_status AS label,
    * EXCLUDE (
        bill_id, visit_id, visit_date, billing_date, claim_status, approved_amount, payment_days
    ) REPLACE (coalesce(insurance_provider, 'Unknown') AS insurance_provider)
FROM claim_inputs
WHERE bill_id NOTNULL

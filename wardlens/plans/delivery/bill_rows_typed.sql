-- uses: delivered_rows
SELECT readings['bill_id']::BIGINT AS bill_id,
    readings['visit_id']::BIGINT AS visit_id,
    readings['billed_amount']::DECIMAL(18, 2) AS billed_amount,
    readings['approved_amount']::DECIMAL(18, 2) AS approved_amount,
    readings['claim_status'] AS claim_status,
    readings['payment_days']::INTEGER AS payment_days,
    readings['billing_date']::DATE AS billing_date,
    failed_fields
FROM delivered_rows
WHERE table_name = 'billing'

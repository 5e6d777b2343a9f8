-- uses: high_billed_unapproved
SELECT * EXCLUDE (patient_id, payment_days, billing_date), 20 AS billed_amount_twentieth
FROM high_billed_unapproved
ORDER BY billed_amount DESC, bill_id
LIMIT 20

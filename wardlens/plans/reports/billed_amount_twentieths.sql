-- uses: claims
SELECT bill_id, billed_amount, row_number() OVER by_amount AS amount_rank,
    (ntile(20) OVER by_amount)::INTEGER AS billed_amount_twentieth
FROM claims
WINDOW by_amount AS (ORDER BY billed_amount, bill_id)

-- uses: claim_training_frame
SELECT bill_id, split,
    count(*) FILTER (split = 'train') OVER insurer AS provider_total_claims,
    count(*) FILTER (split = 'train' AND label = 'Rejected') OVER insurer AS provider_rejected_claims,
    coalesce(
        provider_rejected_claims / nullif(provider_total_claims, 0),
        avg((label = 'Rejected')::INT) FILTER (split = 'train') OVER ()
    ) AS provider_rejection_rate,
    billed_amount * provider_rejection_rate AS expected_rejected_amount,
    billed_amount / nullif(avg(billed_amount) FILTER (split = 'train') OVER ward, 0)
        AS billed_to_department_ratio,
    length_of_stay_hours / nullif(avg(length_of_stay_hours) FILTER (split = 'train') OVER ward, 0)
        AS stay_to_department_ratio
FROM claim_training_frame
WINDOW insurer AS (PARTITION BY insurance_provider), ward AS (PARTITION BY department)

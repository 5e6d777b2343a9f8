-- uses: claims
SELECT *, coalesce(sum(day_claims) OVER earlier, 0)::BIGINT AS prior_claim_count,
    coalesce(sum(day_rejected) OVER earlier, 0)::BIGINT AS prior_rejected_count,
    prior_rejected_count / nullif(prior_claim_count, 0) AS prior_rejection_rate
FROM (
    SELECT insurance_provider, billing_date, count(*) AS day_claims,
        count(*) FILTER (claim_status = 'Rejected') AS day_rejected
    FROM claims
    GROUP BY ALL
)
WINDOW earlier AS (
    PARTITION BY insurance_provider ORDER BY billing_date
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
)

-- uses: claims
SELECT insurance_provider, count(*) AS total_claims,
    count(*) FILTER (claim_status = 'Rejected') AS rejected_claims,
    round((100 * rejected_claims / total_claims)::DECIMAL(38, 12), 2)::DOUBLE
        AS claim_rejection_rate_pct
FROM claims
GROUP BY insurance_provider
ORDER BY 4 DESC, 3 DESC, 1 NULLS FIRST
LIMIT 5

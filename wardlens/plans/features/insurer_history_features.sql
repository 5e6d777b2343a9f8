-- uses: encounters
SELECT visit_id, insurance_provider,
    count(*) OVER insurer AS provider_total_claims,
    count(rejection) OVER insurer AS provider_rejected_claims,
    provider_rejected_claims / provider_total_claims AS provider_rejection_rate,
    count(*) OVER earlier AS provider_prior_claim_count,
    count(rejection) OVER earlier AS provider_prior_rejected_count,
    coalesce(
        provider_prior_rejected_count / nullif(provider_prior_claim_count, 0),
        count(rejection) OVER () / count(*) OVER ()
    ) AS provider_prior_rejection_rate,
    (provider_prior_claim_count = 0)::INTEGER AS provider_prior_rejection_missing_flag
FROM (SELECT *, if(claim_status = 'Rejected', 1, NULL) AS rejection FROM encounters)
WINDOW insurer AS (PARTITION BY insurance_provider),
    earlier AS (
        PARTITION BY insurance_provider
        ORDER BY billing_date NULLS LAST, bill_id, patient_id, visit_date, visit_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )

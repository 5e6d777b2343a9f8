-- uses: claims
SELECT insurance_provider, count(*) AS total_claims,
    count(payment_days) AS claims_with_payment_days,
    round(avg(payment_days)::DECIMAL(38, 12), 2)::DOUBLE AS avg_payment_days
FROM claims
GROUP BY ALL

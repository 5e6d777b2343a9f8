-- uses: claims
SELECT insurance_provider, count(DISTINCT patient_id) AS covered_patients, count(*) AS total_visits,
    sum(billed_amount)::DECIMAL(28, 2) AS total_billed_amount
FROM claims
GROUP BY ALL
ORDER BY 4 DESC, 1 NULLS FIRST
LIMIT 10

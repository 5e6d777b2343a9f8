-- uses: encounters
SELECT department, count(*) AS total_visits,
    round(avg(length_of_stay_hours)::DECIMAL(38, 12), 2)::DOUBLE AS avg_length_of_stay_hours,
    count(*) FILTER (risk_score = 'High') AS high_risk_visits,
    round((100 * high_risk_visits / total_visits)::DECIMAL(38, 12), 2)::DOUBLE
        AS high_risk_visit_pct,
    sum(billed_amount)::DECIMAL(28, 2) AS total_billed_amount,
    coalesce(sum(approved_amount), 0)::DECIMAL(28, 2) AS total_approved_amount,
    round(total_approved_amount::DOUBLE / nullif(total_billed_amount, 0), 4)
        AS revenue_realization_ratio
FROM encounters
GROUP BY department

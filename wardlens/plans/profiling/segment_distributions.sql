-- uses: encounters
SELECT segment_column, segment_value, count(*) AS visit_count,
    count(DISTINCT patient_id) AS patient_count,
    round(avg(length_of_stay_hours)::DECIMAL(38, 12), 4)::DOUBLE AS avg_los_hours,
    round(avg(if(risk_score = 'High', 1, 0))::DECIMAL(38, 12), 4)::DOUBLE AS high_risk_rate,
    round(avg(if(claim_status = 'Rejected', 1, 0))::DECIMAL(38, 12), 4)::DOUBLE
        AS rejected_claim_rate,
    round(avg(payment_days)::DECIMAL(38, 12), 4)::DOUBLE AS avg_payment_days,
    coalesce(sum(billed_amount), 0)::DECIMAL(28, 2) AS total_billed_amount,
    coalesce(sum(approved_amount), 0)::DECIMAL(28, 2) AS total_approved_amount,
    round((count(*) / (SELECT count(*) FROM encounters))::DECIMAL(38, 12), 4)::DOUBLE AS visit_pct,
    round(total_approved_amount::DOUBLE / nullif(total_billed_amount, 0), 4)
        AS revenue_realization_ratio
FROM encounters UNPIVOT INCLUDE NULLS (
    segment_value FOR segment_column IN (department, visit_type, insurance_provider, city)
)
GROUP BY segment_column, segment_value

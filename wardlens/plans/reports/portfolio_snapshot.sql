-- uses: encounters, department_workload, top_insurers_by_rejection
SELECT count(*) AS encounter_count,
    coalesce(sum(billed_amount), 0)::DECIMAL(28, 2) AS total_billed_amount,
    coalesce(sum(approved_amount), 0)::DECIMAL(28, 2) AS total_approved_amount,
    (total_billed_amount - total_approved_amount)::DECIMAL(28, 2) AS revenue_gap,
    round(total_approved_amount::DOUBLE / nullif(total_billed_amount, 0), 6) AS realization_ratio,
    count(*) FILTER (risk_score = 'High') AS high_risk_count,
    high_risk_count / nullif(encounter_count, 0) AS high_risk_share,
    count(*) FILTER (claim_status = 'Rejected') AS rejected_count,
    (
        SELECT first(department ORDER BY total_visits DESC, department) FROM department_workload
    ) AS busiest_department,
    (
        SELECT department FROM department_workload
        ORDER BY avg_length_of_stay_hours DESC, total_visits DESC, department LIMIT 1
    ) AS longest_stay_department,
    (
        SELECT department FROM department_workload
        ORDER BY high_risk_visit_pct DESC, total_visits DESC, department LIMIT 1
    ) AS riskiest_department,
    (
        SELECT insurance_provider FROM top_insurers_by_rejection
        ORDER BY claim_rejection_rate_pct DESC, rejected_claims DESC, 1 NULLS FIRST LIMIT 1
    ) AS most_rejecting_insurer
FROM encounters

-- uses: encounters
SELECT visit_id, department,
    avg(length_of_stay_hours) OVER ward AS department_avg_los_hours,
    avg((risk_score = 'High')::INTEGER) OVER ward AS department_high_risk_rate,
    coalesce(sum(approved_amount) OVER ward, 0)::DOUBLE / nullif(sum(billed_amount) OVER ward, 0)
        AS department_revenue_realization_ratio
FROM encounters
WINDOW ward AS (PARTITION BY department)

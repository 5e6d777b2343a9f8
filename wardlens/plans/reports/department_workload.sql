-- Volume, stay and risk per department over all visits.
SELECT department, count(*) AS total_visits,
    round(avg(length_of_stay_hours)::DECIMAL(38, 12), 2)::DOUBLE AS avg_length_of_stay_hours,
    count(*) FILTER (risk_score = 'High') AS high_risk_visits,
    round((100 * high_risk_visits / total_visits)::DECIMAL(38, 12), 2)::DOUBLE
        AS high_risk_visit_pct
FROM visits
GROUP BY department

SELECT doctor_id, count(*) FILTER (risk_score = 'High') AS high_risk_visits
FROM visits
GROUP BY ALL
HAVING high_risk_visits > 0
ORDER BY 2 DESC, 1
LIMIT 10

-- uses: department_workload
SELECT department, total_visits, avg_length_of_stay_hours
FROM department_workload
ORDER BY 3 DESC, 2 DESC, 1
LIMIT 5

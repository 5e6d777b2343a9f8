-- uses: department_workload
SELECT department, total_visits FROM department_workload ORDER BY 2 DESC, 1 LIMIT 10

-- uses: department_workload
SELECT * EXCLUDE (avg_length_of_stay_hours) FROM department_workload

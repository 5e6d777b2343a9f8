SELECT visit_id, patient_id,
    count(*) OVER patient AS patient_total_visits,
    avg(length_of_stay_hours) OVER patient AS patient_avg_los_hours,
    count(*) OVER earlier AS patient_prior_visit_count,
    coalesce(avg(length_of_stay_hours) OVER earlier, median(length_of_stay_hours) OVER ())
        AS patient_prior_avg_los_hours,
    (patient_prior_visit_count = 0)::INTEGER AS patient_prior_avg_los_missing_flag
FROM visits SEMI JOIN patients USING (patient_id)
WINDOW patient AS (PARTITION BY patient_id),
    earlier AS (
        PARTITION BY patient_id ORDER BY visit_date, visit_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )

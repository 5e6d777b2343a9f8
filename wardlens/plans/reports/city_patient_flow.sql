SELECT city, count(DISTINCT patient_id) AS total_patients, count(visit_id) AS total_visits,
    round((total_visits / total_patients)::DECIMAL(38, 12), 2)::DOUBLE AS avg_visits_per_patient
FROM patients LEFT JOIN visits USING (patient_id)
GROUP BY city

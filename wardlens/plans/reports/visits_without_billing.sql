SELECT * EXCLUDE (length_of_stay_hours, doctor_id) FROM visits ANTI JOIN billing USING (visit_id)

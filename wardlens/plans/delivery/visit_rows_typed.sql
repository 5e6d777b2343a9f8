-- uses: delivered_rows
SELECT readings['visit_id']::BIGINT AS visit_id,
    readings['patient_id']::BIGINT AS patient_id,
    readings['visit_date']::DATE AS visit_date,
    readings['department'] AS department,
    readings['visit_type'] AS visit_type,
    readings['length_of_stay_hours']::DOUBLE + 0.0 AS length_of_stay_hours,
    readings['risk_score'] AS risk_score,
    readings['doctor_id']::BIGINT AS doctor_id,
    failed_fields
FROM delivered_rows
WHERE table_name = 'visits'

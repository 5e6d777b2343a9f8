-- uses: delivered_rows
SELECT readings['patient_id']::BIGINT AS patient_id,
    readings['age']::INTEGER AS age,
    readings['gender'] AS gender,
    readings['city'] AS city,
    readings['insurance_provider'] AS insurance_provider,
    readings['chronic_flag']::INTEGER AS chronic_flag,
    readings['registration_date']::DATE AS registration_date,
    failed_fields
FROM delivered_rows
WHERE table_name = 'patients'

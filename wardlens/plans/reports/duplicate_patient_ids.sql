SELECT raw_patient_id,
    try_cast(regexp_extract(raw_patient_id, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT)
        AS patient_id,
    count(*) AS duplicate_count
FROM (SELECT patient_id AS raw_patient_id FROM raw_patients)
GROUP BY ALL
HAVING duplicate_count > 1

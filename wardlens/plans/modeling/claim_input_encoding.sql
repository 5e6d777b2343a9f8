-- uses: claim_training_frame
WITH cells AS (
    SELECT *, input IN (
        'gender', 'city', 'insurance_provider', 'department', 'visit_type', 'doctor_id', 'age_band'
    ) AS is_category
    FROM (SELECT COLUMNS(* EXCLUDE (bill_id, visit_id, label))::VARCHAR FROM claim_training_frame)
        UNPIVOT (value FOR input IN (COLUMNS(* EXCLUDE (split))))
)
SELECT input AS encoded_name,
    median(value::DOUBLE) FILTER (split = 'train') AS fill_value,
    avg(value::DOUBLE) FILTER (split = 'train') AS center,
    coalesce(nullif(stddev_pop(value::DOUBLE) FILTER (split = 'train'), 0), 1) AS scale,
    (avg(value::DOUBLE) FILTER (split = 'test') - center) / scale AS test_mean
FROM cells
WHERE NOT is_category
GROUP BY input
UNION ALL
SELECT input || '=' || value, NULL, NULL, NULL,
    count(*) FILTER (split = 'test')
        / (SELECT count(*) FROM claim_training_frame WHERE split = 'test')
FROM cells
WHERE is_category
GROUP BY input, value
HAVING bool_or(split = 'train')

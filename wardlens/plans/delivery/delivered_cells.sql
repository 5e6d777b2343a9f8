-- Every delivered cell with its row, its trimmed text and what that text reads as.
WITH cells AS (
    SELECT 'patients' AS table_name, *
    FROM (SELECT row_number() OVER (ORDER BY r) AS row_id, * FROM raw_patients r)
        UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'visits', *
    FROM (SELECT row_number() OVER (ORDER BY r) AS row_id, * FROM raw_visits r)
        UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (row_id))))
    UNION ALL
    SELECT 'billing', *
    FROM (SELECT row_number() OVER (ORDER BY r) AS row_id, * FROM raw_billing r)
        UNPIVOT INCLUDE NULLS (cell FOR field_name IN (COLUMNS(* EXCLUDE (row_id))))
), shaped AS (
    SELECT *, nullif(trim(cell, ' '), '') AS content,
        nullif(regexp_extract(content, '^[+-]?[0-9]+(\.[0-9]+)?$'), '') AS digits
    FROM cells
), readings AS (
    SELECT *,
        CASE
            WHEN field_name LIKE '%\_id' ESCAPE '\'
                THEN try_cast(split_part(digits, '.', 1) AS BIGINT)::VARCHAR
            WHEN field_name IN ('age', 'chronic_flag', 'payment_days')
                THEN try_cast(split_part(digits, '.', 1) AS INTEGER)::VARCHAR
            WHEN field_name LIKE '%amount' THEN try_cast(digits AS DECIMAL(18, 2))::VARCHAR
            WHEN field_name LIKE '%hours'
                THEN if(isfinite(try_cast(digits AS DOUBLE)), digits, NULL)
            WHEN field_name NOT LIKE '%date' THEN content
            WHEN regexp_full_match(content, '\d{4}-\d\d-\d\d') AND content >= '0001'
                THEN try_cast(content AS DATE)::VARCHAR
        END AS reading,
        try_cast(reading AS DOUBLE) AS amount
    FROM shaped
)
SELECT table_name, row_id, field_name, cell, reading,
    CASE
        WHEN content IS NULL THEN if(
            field_name IN ('insurance_provider', 'approved_amount', 'payment_days'), NULL, 'missing'
        )
        WHEN reading IS NULL THEN 'unreadable'
        WHEN CASE field_name
            WHEN 'age' THEN amount NOT BETWEEN 0 AND 120
            WHEN 'gender' THEN reading NOT IN ('M', 'F')
            WHEN 'chronic_flag' THEN amount NOT IN (0, 1)
            WHEN 'visit_type' THEN reading NOT IN ('OPD', 'ER', 'ICU')
            WHEN 'length_of_stay_hours' THEN amount < 0
            WHEN 'risk_score' THEN reading NOT IN ('Low', 'Medium', 'High')
            WHEN 'billed_amount' THEN amount < 0
            WHEN 'approved_amount' THEN amount < 0 OR amount > max(amount)
                FILTER (field_name = 'billed_amount') OVER (PARTITION BY table_name, row_id)
            WHEN 'claim_status' THEN reading NOT IN ('Paid', 'Pending', 'Rejected')
            WHEN 'payment_days' THEN amount < 0
        END THEN 'out_of_limits'
    END AS fault
FROM readings

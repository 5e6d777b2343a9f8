SELECT source_table,
    try_cast(regexp_extract(id, '^ *([+-]?[0-9]+)(\.[0-9]+)? *$', 1) AS BIGINT) AS record_id,
    field_name, field_value, 'Missing or invalid ' || field_name AS issue_description
FROM (
    SELECT 'visits', visit_id, 'length_of_stay_hours', length_of_stay_hours FROM raw_visits
    UNION ALL SELECT 'billing', bill_id, 'payment_days', payment_days FROM raw_billing
) cells(source_table, id, field_name, field_value)
WHERE coalesce(trim(field_value, ' '), '') = ''
    OR try_cast(regexp_extract(field_value, '^ *(-[0-9]*\.?[0-9]+)', 1) AS DOUBLE) < 0

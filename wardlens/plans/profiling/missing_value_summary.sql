-- uses: encounters
SELECT field_name, count(*) - count(value) AS missing_count,
    round((100 * missing_count / count(*))::DECIMAL(38, 12), 2)::DOUBLE AS missing_pct,
    count(*) FILTER (value = 0) AS zero_count, count(value) AS non_missing_count
FROM (
    SELECT COLUMNS(['approved_amount', 'payment_days', 'length_of_stay_hours'])::DOUBLE
    FROM encounters
) UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(*)))
GROUP BY field_name

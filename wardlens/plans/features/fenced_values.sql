-- Each encounter's three fenced values, with their field's quartiles and their category.
-- uses: encounters
SELECT *,
    quantile_cont(value, 0.25) OVER (PARTITION BY field_name) AS q1,
    quantile_cont(value, 0.75) OVER (PARTITION BY field_name) AS q3,
    CASE
        WHEN value ISNULL THEN 'missing'
        WHEN q1 - value > 3 * (q3 - q1) THEN 'extreme_low'
        WHEN value - q3 > 3 * (q3 - q1) THEN 'extreme_high'
        WHEN q1 - value > 1.5 * (q3 - q1) THEN 'mild_low'
        WHEN value - q3 > 1.5 * (q3 - q1) THEN 'mild_high'
        ELSE 'normal'
    END AS category
FROM (
    SELECT visit_id, COLUMNS(['billed_amount', 'payment_days', 'length_of_stay_hours'])::DOUBLE
    FROM encounters
) UNPIVOT INCLUDE NULLS (value FOR field_name IN (COLUMNS(* EXCLUDE (visit_id))))

-- uses: encounters, claims
WITH ranked AS (
    SELECT 'risk' AS model_name, visit_id, visit_date AS sort_date,
        row_number() OVER (ORDER BY visit_date, visit_id) AS time_rank, count(*) OVER () AS n
    FROM encounters
    UNION ALL
    SELECT 'claim', visit_id, billing_date,
        row_number() OVER (ORDER BY billing_date, bill_id), count(*) OVER ()
    FROM claims
)
SELECT * EXCLUDE (n),
    CASE WHEN time_rank > n * 4 // 5 THEN 'test'
        WHEN time_rank > (n * 4 // 5) * 4 // 5 THEN 'validation' ELSE 'fit' END AS split
FROM ranked

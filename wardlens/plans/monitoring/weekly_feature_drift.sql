-- uses: bucketed_values
WITH shares AS (
    SELECT field AS feature,
        if(is_reference, NULL, date_trunc('week', visit_date)::DATE) AS week_start,
        [bucket] AS slot, count(*) AS n,
        n / sum(count(*)) OVER (PARTITION BY field, week_start) AS share
    FROM bucketed_values
    WHERE model_name = 'risk' AND field IN (
        'gender', 'city', 'insurance_provider', 'department', 'visit_type', 'age',
        'length_of_stay_hours', 'billed_amount'
    )
    GROUP BY field, week_start, bucket
), paired AS (
    SELECT feature, week_start, n, r, c
    FROM (SELECT DISTINCT feature, week_start FROM shares WHERE week_start NOTNULL)
    JOIN (SELECT feature, slot, share AS r FROM shares WHERE week_start ISNULL) USING (feature)
    FULL JOIN (SELECT * RENAME (share AS c) FROM shares WHERE week_start NOTNULL)
        USING (feature, week_start, slot)
), runs AS (
    SELECT week_start, feature, sum(n)::BIGINT AS current_rows,
        round(sum(
            (greatest(c, 1e-6) - greatest(r, 1e-6)) * ln(greatest(c, 1e-6) / greatest(r, 1e-6))
        ), 6) AS psi
    FROM paired
    GROUP BY ALL
)
SELECT *, psi >= 0.2 AND lag(psi, 1, 0) OVER (PARTITION BY feature ORDER BY week_start) >= 0.2
    AS retraining_review
FROM runs

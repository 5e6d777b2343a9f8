-- The feature drift report without its JSON summaries.
-- uses: bucketed_values
WITH shares AS (
    SELECT model_name, field, is_category, bucket,
        count(*) FILTER (is_reference) / sum(count(*) FILTER (is_reference)) OVER feature AS r,
        count(*) FILTER (NOT is_reference) / sum(count(*) FILTER (NOT is_reference)) OVER feature
            AS c
    FROM bucketed_values
    WHERE field NOT IN ('approved_amount', 'payment_days')
        AND (model_name = 'claim' OR NOT regexp_matches(field, 'bill|^provider|outlier'))
    GROUP BY model_name, field, is_category, bucket
    WINDOW feature AS (PARTITION BY model_name, field)
)
SELECT model_name, field AS feature, if(is_category, 'categorical', 'numeric') AS feature_type,
    round(sum(
        (greatest(c, 1e-6) - greatest(r, 1e-6)) * ln(greatest(c, 1e-6) / greatest(r, 1e-6))
    ), 6) AS psi,
    if(psi < 0.1, 'stable', if(psi < 0.2, 'watch', 'drift')) AS severity,
    round(sum(if(bucket ISNULL, r, 0)), 6) AS reference_missing_rate,
    round(sum(if(bucket ISNULL, c, 0)), 6) AS current_missing_rate
FROM shares
GROUP BY model_name, field, is_category

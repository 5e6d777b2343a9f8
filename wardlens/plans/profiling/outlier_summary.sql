-- uses: fenced_values
WITH counts AS (
    SELECT field_name, q1 AS low, q3 AS high,
        count(*) FILTER (category = 'normal') AS normal_count,
        count(*) FILTER (category = 'missing') AS missing_count,
        count(*) FILTER (category = 'mild_low') AS mild_low_count,
        count(*) FILTER (category = 'mild_high') AS mild_high_count,
        count(*) FILTER (category = 'extreme_low') AS extreme_low_count,
        count(*) FILTER (category = 'extreme_high') AS extreme_high_count,
        count(*) - normal_count - missing_count AS outlier_count,
        round((100 * outlier_count / count(*))::DECIMAL(38, 12), 2)::DOUBLE AS outlier_pct
    FROM fenced_values
    GROUP BY field_name, q1, q3
)
SELECT field_name, round(low, 6) AS q1, round(high, 6) AS q3, round(high - low, 6) AS iqr,
    round(low - 1.5 * (high - low), 6) AS mild_low_threshold,
    round(high + 1.5 * (high - low), 6) AS mild_high_threshold,
    round(low - 3 * (high - low), 6) AS extreme_low_threshold,
    round(high + 3 * (high - low), 6) AS extreme_high_threshold,
    * EXCLUDE (field_name, low, high)
FROM counts

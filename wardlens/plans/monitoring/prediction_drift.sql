-- uses: windowed_predictions
WITH counts AS (
    SELECT model_name, algorithm, prediction, count(*) FILTER (is_reference) AS earlier,
        count(*) FILTER (NOT is_reference) AS later
    FROM windowed_predictions
    GROUP BY ALL
), shares AS (
    SELECT *, earlier / greatest(sum(earlier) OVER model, 1) AS r,
        later / sum(later) OVER model AS c, prediction IN ('High', 'Rejected') AS is_business
    FROM counts
    WINDOW model AS (PARTITION BY model_name, algorithm)
)
SELECT model_name, algorithm, sum(earlier)::BIGINT AS reference_rows,
    sum(later)::BIGINT AS current_rows,
    round(sum(
        (greatest(c, 1e-6) - greatest(r, 1e-6)) * ln(greatest(c, 1e-6) / greatest(r, 1e-6))
    ), 6) AS psi,
    if(psi < 0.1, 'stable', if(psi < 0.2, 'watch', 'drift')) AS severity,
    round(sum(if(is_business, r, 0))::DECIMAL(38, 12), 6)::DOUBLE AS reference_business_class_rate,
    round(sum(if(is_business, c, 0))::DECIMAL(38, 12), 6)::DOUBLE AS current_business_class_rate
FROM shares
GROUP BY model_name, algorithm

-- uses: windowed_predictions
WITH shares AS (
    SELECT model_name, algorithm,
        if(is_reference, NULL, date_trunc('week', scored_at)::DATE) AS week_start,
        prediction, count(*) AS n,
        n / sum(count(*)) OVER (PARTITION BY model_name, algorithm, week_start) AS share
    FROM windowed_predictions
    GROUP BY model_name, algorithm, week_start, prediction
), paired AS (
    SELECT model_name, algorithm, week_start, n, r, c
    FROM (SELECT DISTINCT model_name, algorithm, week_start FROM shares WHERE week_start NOTNULL)
    JOIN (SELECT model_name, algorithm, prediction, share AS r FROM shares WHERE week_start ISNULL)
        USING (model_name, algorithm)
    FULL JOIN (SELECT * RENAME (share AS c) FROM shares WHERE week_start NOTNULL)
        USING (model_name, algorithm, week_start, prediction)
), runs AS (
    SELECT model_name, algorithm, week_start, sum(n)::BIGINT AS current_rows,
        round(sum(
            (greatest(c, 1e-6) - greatest(r, 1e-6)) * ln(greatest(c, 1e-6) / greatest(r, 1e-6))
        ), 6) AS psi
    FROM paired
    GROUP BY ALL
)
SELECT *, if(psi < 0.1, 'stable', if(psi < 0.2, 'watch', 'drift')) AS severity,
    psi >= 0.2 AND lag(psi, 1, 0) OVER (PARTITION BY model_name, algorithm ORDER BY week_start)
        >= 0.2 AS retraining_review
FROM runs
